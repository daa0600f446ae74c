"""Connected groups of accounts and bylines.

The graph has a node per topic account and per distinct byline; each valid
record links its topic's account to its byline.  Components are found over the
distinct edges, whose number is that of distinct (account, byline) pairs, not of
articles, in a number of rounds that grows with the logarithm of the largest group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.stamps import topic_account
from pressroom.operators import records as R
from pressroom.operators.components import connected_components


def byline_edges(log: DataFrame) -> DataFrame:
    """Distinct ``(account, byline)`` pairs of valid records with a byline."""
    fields = R.nullable_fields(log, ("publisher_name",))
    return (
        fields.where(F.col("publisher_name").isNotNull())
        .select(topic_account(F.col("topic")).alias("account"), F.col("publisher_name").alias("byline"))
        .where(F.col("account").isNotNull())
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """``publisher_name, component, n_accounts`` for every byline; a group is named by its smallest account."""
    # Accounts come before bylines, so the smallest node of a group is an account.
    account = F.struct(F.lit(0).alias("kind"), F.col("account").alias("account"), F.lit("").alias("byline"))
    byline = F.struct(F.lit(1).alias("kind"), F.lit(0).cast("bigint").alias("account"), F.col("byline").alias("byline"))
    nodes = connected_components(edges.select(account.alias("u"), byline.alias("v"))).select(
        "node.*", F.col("component.account").alias("component")
    )
    sizes = nodes.where("kind = 0").groupBy("component").agg(F.count("*").alias("n_accounts"))
    return nodes.where("kind = 1").join(sizes, "component").select(F.col("byline").alias("publisher_name"), "component", "n_accounts")
