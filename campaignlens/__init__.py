"""Campaign analytics on Spark: reports on the people, memberships, tags and
contact details of organizing campaigns, built from DataFrame operators."""

__version__ = "0.1.0"
