"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.layout import fits_broadcast
from lakewright.operators.skew import SALT, salt_hot_keys

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed facts to a lookup table, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(lookup_df):
        return facts.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(facts, lookup_df, keys, how, key_source)


def salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key, including null, to spread its rows over several tasks.

    Hot keys are detected from the data, and only their lookup rows are replicated, once per salt. The result matches
    a plain join. If ``facts`` is expensive to recompute, pass a cheaper DataFrame with the same keys as ``key_source``.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"A salted join is one of {_JOIN_TYPES}, not {how!r}")
    salted_facts, replicated_lookup = salt_hot_keys(facts, lookup_df, keys, key_source)
    return salted_facts.join(replicated_lookup, [*keys, SALT], how).drop(SALT)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to the distinct keys of ``keys_df`` if they fit in a broadcast; otherwise return it unchanged.

    This is only an optimization: downstream steps must produce the same result on the unfiltered rows.
    """
    distinct_keys = keys_df.select(*keys).distinct()
    if not fits_broadcast(distinct_keys):
        return df
    return df.join(F.broadcast(distinct_keys), list(keys), "left_semi").select(
        *df.columns
    )
