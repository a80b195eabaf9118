"""Flatten the account ownership hierarchy and roll up ledger activity through it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import zero_if_null, total
from lakewright.operators.hierarchy import flatten_hierarchy, roll_up


def flatten_ownership(accounts: DataFrame) -> DataFrame:
    """Return each account's root account, depth and path, with leaf and cycle flags."""
    flattened = flatten_hierarchy(accounts, "account_id", "parent_account_id")
    return flattened.withColumnsRenamed(
        {"root": "root_account_id", "path": "account_path"}
    )


def roll_up_group_activity(
    ownership: DataFrame, valued_entries: DataFrame
) -> DataFrame:
    """Sum entry counts and USD amounts over each account and its descendants, excluding accounts in cycles."""
    activity = valued_entries.groupBy("account_id").agg(
        F.count("*").alias("entries"),
        F.count_if(F.isnull("amount_usd")).alias("unvalued"),
        total("amount_usd").alias("usd"),
    )
    nodes = ownership.select(
        "account_id",
        "depth",
        F.col("account_path").alias("path"),
        F.lit(1).alias("accounts"),
    )
    nodes_with_activity = nodes.join(activity, "account_id", "left")
    return roll_up(
        nodes_with_activity, "account_id", ["accounts", "entries", "unvalued", "usd"]
    ).select(
        "account_id",
        "depth",
        "group_accounts",
        zero_if_null("own_entries").alias("own_entries"),
        zero_if_null("group_entries").alias("group_entries"),
        zero_if_null("group_unvalued").alias("unvalued_entries"),
        zero_if_null("group_usd").alias("group_usd"),
    )
