"""Deterministic, bounded-size sampling for model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions import ColumnOrName

DRAW_BITS = 60

# Oversample during the scan so that random variation rarely leaves fewer rows than requested.
_OVERSAMPLING_FACTOR = 1.25


def draw(key: ColumnOrName, seed: int) -> Column:
    """Return a pseudorandom integer in ``[0, 2 ** DRAW_BITS)`` determined only by the key and seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - DRAW_BITS)


def sample_by_hash(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, independent of partitioning. Inputs within the limit are only deduplicated."""
    fraction = F.lit(max_rows / max(df.count(), 1))
    return _take_lowest_draws(df, df.columns, draw(key, seed) / fraction, max_rows)


def balanced_sample(
    df: DataFrame,
    key: str,
    label: str,
    value: Column,
    max_rows: int,
    max_labels: int,
    seed: int = 0,
) -> DataFrame:
    """Sample ``label`` and ``value`` from up to ``max_rows`` rows, stratified with an equal quota per non-null label."""
    labelled = df.filter(F.isnotnull(label))
    counts = dict(labelled.groupBy(label).count().limit(max_labels + 1).collect())
    if len(counts) > max_labels:
        raise ValueError(f"{label} has more than {max_labels} values")
    if not counts:
        return labelled.select(label, value)
    fractions = [max_rows / len(counts) / count for count in counts.values()]
    fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[F.col(label)]
    return _take_lowest_draws(
        labelled, [label, value], draw(key, seed) / fraction, max_rows
    )


def _take_lowest_draws(
    df: DataFrame, columns: Sequence[ColumnOrName], scaled_draw: Column, max_rows: int
) -> DataFrame:
    candidates = (
        df.filter(scaled_draw < _OVERSAMPLING_FACTOR * 2.0**DRAW_BITS)
        .select(scaled_draw.alias("_draw"), *columns)
        .distinct()
    )
    return candidates.orderBy(*candidates.columns).limit(max_rows).drop("_draw")
