"""How likely members without a card are to sign, learned from all members."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.operators.members import suppress_tagged, suppressing_tags
from campaignlens.operators.scope import Scope
from campaignlens.operators.tags import active_tags, card_dates
from campaignlens.plans.settings import Categories
from campaignlens.plans.support import members_with_cards
from campaignlens.sources.crm import CrmTables

MEMBER = ["campaign_id", "entity_id"]
PENALTY = 0.005  # times the sum of all squared weights


def members_with_traits(t: CrmTables, categories: Categories, trait_category_ids: Sequence[int], on_bad_date: str = "raise") -> DataFrame:
    """Distinct members of existing campaigns, with ``signed`` 1 or 0 and their traits in order.

    A trait is a live tag of the listed categories or an assessment level, in the same campaign. Every member
    has the trait ``member``, so nobody's list is empty.
    """
    cards = card_dates(t, None, categories.authorization_card, on_bad_date).where("card_date is not null")
    tags = active_tags(t, None, list(trait_category_ids)).select(
        "campaign_id", F.col("taggable_id").alias("entity_id"), F.concat(F.lit("tag "), "tag_id").alias("trait")
    )
    levels = t.memberships.where("latest_assessment_level is not null").select(
        *MEMBER, F.concat(F.lit("level "), "latest_assessment_level").alias("trait")
    )
    traits = tags.union(levels).groupBy(*MEMBER).agg(F.collect_set("trait").alias("traits"))
    every = F.array_append(F.coalesce("traits", F.array().cast("array<string>")), F.lit("member"))
    return members_with_cards(t, t.memberships, cards).join(traits, MEMBER, "left").withColumn("traits", F.sort_array(every))


def signing_likelihood(
    t: CrmTables,
    scope: Scope,
    categories: Categories,
    trait_category_ids: Sequence[int],
    keep: Callable[[DataFrame], DataFrame],
    on_bad_date: str = "raise",
) -> DataFrame:
    """Members without a card, and how likely they are to sign by what signers and others have in common.

    A logistic regression on the members' traits, one for all campaigns.
    People with a do-not-contact or exit tag in any campaign of ``scope`` are
    learned from but not listed. If nobody has signed, the likelihood is 0.
    Members with the same traits are learned from as one row with a weight, so
    the fit's passes read far fewer rows than there are members. ``keep``
    stores a DataFrame and returns it read back.
    """
    members = keep(members_with_traits(t, categories, trait_category_ids, on_bad_date))
    unsigned = members.where("signed = 0").select(*MEMBER, "traits")
    listed = suppress_tagged(unsigned, suppressing_tags(t, scope, [categories.do_not_contact, categories.not_in_unit]))
    if members.agg(F.count_distinct("signed")).first()[0] < 2:
        return listed.select(*MEMBER, F.lit(0.0).alias("likelihood"))
    alike = keep(members.groupBy("traits", "signed").agg(F.count("*").cast("double").alias("n")))
    vectorizer = CountVectorizer(inputCol="traits", outputCol="features", binary=True, vocabSize=2**31 - 1).fit(alike)
    # The regression halves its penalty on squared weights.
    regression = LogisticRegression(
        labelCol="signed", weightCol="n", regParam=2 * PENALTY, standardization=False, maxIter=1000, tol=1e-12
    )
    scored = regression.fit(vectorizer.transform(alike)).transform(vectorizer.transform(listed))
    return scored.select(*MEMBER, vector_to_array("probability")[1].alias("likelihood"))
