"""Plans: reports, stored runs, jobs and their settings."""
