"""Upserts and deletes by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    delete: DataFrame | None = None,
) -> DataFrame:
    """Remove the ``target`` rows that match ``delete``, then upsert ``updates``, which must be unique by key.

    ``delete`` matches on whichever key columns it has. Key comparison is null-safe, and missing columns become null.
    """
    retained = (
        target if delete is None else filter_by_keys(target, delete, keys, "left_anti")
    )
    return filter_by_keys(retained, updates, keys, "left_anti").unionByName(
        updates, allowMissingColumns=True
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter ``df`` with a null-safe semi-join (or anti-join, with ``left_anti``) on the ``keys`` in ``keys_df``."""
    join_keys = [key for key in keys if key in keys_df.columns]
    aliased = keys_df.selectExpr(*(f"`{key}` AS `_wanted_{key}`" for key in join_keys))
    return df.join(
        aliased,
        F.expr(" AND ".join(f"`{key}` <=> `_wanted_{key}`" for key in join_keys)),
        how,
    )
