"""Mixing sources to target weights with hash thresholds, in built-in functions alone.

Every document has a fixed pseudo-random draw. A source is taken whole as often as its target allows, and the rest of
the target is met by the documents whose draws lie below a threshold. That threshold is found in a histogram of tokens
by the leading bits of the draw, of which only the bucket that holds the boundary is refined. No document is sorted,
and the mix for a smaller budget lies within the mix for any larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions import ColumnOrName
from lakewright.llm.sampling import DRAW_BITS, draw
from lakewright.llm.texts import WORD_PATTERN
from lakewright.operators.joins import lookup_join
from lakewright.operators.numbering import add_row_numbers
from lakewright.session import staged

_BUCKET_BITS = 10


def word_count(text: ColumnOrName) -> Column:
    """The words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def measure(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, by default in words. They are stored, so that texts are read only once."""
    tokens = (
        word_count("text")
        if size is None
        else F.coalesce(size, F.lit(0)).cast("bigint")
    )
    return staged(docs.select("doc_id", "source", tokens.alias("size")))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A ``weight`` for each ``source``: the values of ``cycle`` in turn, by code point order with null last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), "turn", F.asc_nulls_last("source"), start=0
    )
    weight = F.get(F.lit([float(each) for each in cycle]), F.col("turn") % len(cycle))
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """One row per budget and source, with ``source_size``, ``target``, whole ``epochs`` and a draw ``threshold``.

    A budget is a multiple of the size of all documents and is shared by weight. No target exceeds ``max_epochs``
    times its source; the excess goes to the other sources by weight. A mix misses a target by no more than half a
    document, where rows with one ``doc_id`` count together. Null is a source like any other, and a source without a
    positive weight gets nothing.

    Args:
        sizes: as returned by ``measure``.
        weights: ``source`` and ``weight``; the weights of a repeated source add up.
    """
    place = draw("doc_id", seed)
    documents = sizes.select(
        _null_safe_source_key(), "size", place.alias("low"), place.alias("high")
    )
    buckets = staged(
        _build_histogram(documents, ["key"], DRAW_BITS - _BUCKET_BITS).drop("bucket")
    )
    wanted = F.round("target").cast("bigint")
    source_size = F.greatest("source_size", F.lit(1))
    split = {
        "epochs": F.call_function("div", wanted, source_size),
        "missing": wanted % source_size,
    }
    targets = staged(
        _allocate_targets(buckets, weights, budgets, max_epochs).withColumns(split)
    )

    planned = targets.join(
        _compute_sampling_thresholds(targets, buckets, documents),
        ["budget", "key"],
        "left",
    )
    threshold = F.coalesce("threshold", F.lit(0)).alias("threshold")
    return staged(
        planned.select(
            "budget", "key.source", "source_size", "target", "epochs", threshold
        )
    )


def count_copies(
    docs: DataFrame, plan: DataFrame, budget: float = 1.0, seed: int = 0
) -> DataFrame:
    """Each ``row`` of ``docs`` as a struct, with its source's size and target and the ``copies`` that the mix takes.

    ``seed`` must be that of the plan. A source that the plan does not know gets no copies.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        _null_safe_source_key(),
        draw("doc_id", seed).alias("draw"),
    )
    sources = plan.filter(F.col("budget") == budget).withColumn(
        "key", _null_safe_source_key()
    )
    copies = F.coalesce(
        F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int"), F.lit(0)
    )
    return lookup_join(rows, sources, ["key"]).select(
        "row", "source_size", "target", copies.alias("copies")
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, budget: float = 1.0, seed: int = 0
) -> DataFrame:
    """The unchanged rows of ``docs``, each as often as the mix takes it."""
    each_copy = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        count_copies(docs, plan, budget, seed).select("row", each_copy).select("row.*")
    )


def _null_safe_source_key() -> Column:
    """Inside a struct, a null source equals itself in joins."""
    return F.struct("source").alias("key")


def _build_histogram(
    parts: DataFrame, keys: Sequence[str], free_bits: int
) -> DataFrame:
    """The ``size`` and the ``low`` and ``high`` draw per bucket; the draws of a bucket differ in ``free_bits``."""
    grouped = parts.groupBy(*keys, F.shiftright("low", free_bits).alias("bucket"))
    return grouped.agg(
        F.sum("size").alias("size"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


def _allocate_targets(
    buckets: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Share each budget by weight among sources that can take only so much."""
    weighed = (
        weights.groupBy(_null_safe_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
        .filter("weight > 0")
    )
    sized = (
        buckets.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weighed, "key", "left")
    )
    limit = F.when(F.isnotnull("weight"), max_epochs * F.col("source_size")).otherwise(
        0
    )
    sources = staged(sized.withColumn("limit", limit))

    def shared(budget: float) -> DataFrame:
        target = F.least(
            "limit", F.col("weight") * _find_water_fill_level(sources, budget)
        )
        return sources.select(
            F.lit(budget).alias("budget"), "key", "source_size", target.alias("target")
        )

    return reduce(DataFrame.union, map(shared, sorted(set(map(float, budgets)))))


def _find_water_fill_level(sources: DataFrame, budget: float) -> float:
    """The amount per weight at which the budget is spent, or at which every source is full.

    Each pass shares what the full sources leave among the others, which may fill more of them. That is Newton's
    method, so it ends after a few passes, and sources are only ever summed up, however many there are.
    """
    level = 0.0
    while True:
        full = F.col("limit") <= F.col("weight") * level
        unspent = budget * F.sum("source_size") - F.sum(
            F.when(full, F.col("limit")).otherwise(0)
        )
        (raised,) = sources.agg(unspent / F.sum(F.when(~full, F.col("weight")))).first()
        if raised is None or raised <= level:
            return level
        level = raised


def _compute_sampling_thresholds(
    targets: DataFrame, buckets: DataFrame, documents: DataFrame
) -> DataFrame:
    """The draw below which a source has the tokens that are ``missing`` after its whole epochs."""
    keys = ["budget", "key"]
    settled = []
    parts = buckets
    searching = targets.filter("missing > 0").select(
        *keys, "missing", F.lit(0).alias("bucket")
    )
    for free_bits in range(DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        outer = parts.withColumn(
            "bucket", F.shiftright("low", free_bits + _BUCKET_BITS)
        )
        finer = _build_histogram(
            outer.join(searching, ["key", "bucket"]), [*keys, "missing"], free_bits
        )
        before = F.sum("size").over(
            Window.partitionBy(*keys).orderBy("bucket")
        ) - F.col("size")
        left = finer.withColumn("missing", F.col("missing") - before)
        boundary = staged(left.filter("missing >= 0 AND missing < size"))
        threshold = F.col("low") + (2 * F.col("missing") >= F.col("size")).cast("int")
        settled.append(
            boundary.filter("low = high").select(*keys, threshold.alias("threshold"))
        )
        searching = boundary.filter("low < high").select(*keys, "missing", "bucket")
        parts = documents
        if searching.isEmpty():
            break
    return reduce(DataFrame.union, settled)
