"""Bronze-to-silver cleansing: validate raw rows and deduplicate them to one row per key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.dedup import flag_latest, get_latest_per_key
from lakewright.operators.rules import RuleSet
from lakewright.operators.shaping import with_audit_columns
from lakewright.operators.skew import random_salt
from lakewright.operators.summaries import measure
from lakewright.session import run_concurrently
from lakewright.sources.table import Table

DUPLICATE = "duplicate"
DROPPED_BY = "dropped_by"

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class CleansingPipeline:
    """Standardise rows, drop those that fail validation, deduplicate by key, and add derived columns.

    Args:
        prepare: casts and standardises each row before validation.
        precedence: descending sort columns for deduplication; empty if the input is already unique by key.
        finish: adds derived columns after deduplication, so they are computed and shuffled only for retained rows.
    """

    key: str
    rules: RuleSet
    precedence: Sequence[str] = ()
    prepare: Transform = _identity
    finish: Transform = _identity

    @property
    def drop_reasons(self) -> list[str]:
        """The possible reasons for dropping a row, in evaluation order."""
        return [*self.rules.names, DUPLICATE] if self.precedence else self.rules.names

    def refine(self, raw: DataFrame) -> DataFrame:
        """Return one cleansed row for each key that has a valid row."""
        valid = self.rules.keep(self.prepare(raw))
        return self.finish(
            get_latest_per_key(valid, [self.key], self.precedence)
            if self.precedence
            else valid
        )

    def pick(self, raw: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the given prepared ``columns`` of the rows that ``refine`` retains.

        Rows that tie up to the last requested column in ``precedence`` have equal values in all requested columns,
        so later precedence columns are neither read nor shuffled.
        """
        order_columns = self.precedence[: max(map(self.precedence.index, columns)) + 1]
        return get_latest_per_key(
            self.rules.keep(self.prepare(raw)), [self.key], order_columns
        ).select(*columns)

    def explain(self, raw: DataFrame, may_be_skewed: bool = True) -> DataFrame:
        """Return all prepared rows with ``dropped_by``: the first failed rule, ``duplicate``, or null if retained."""
        validated = self.prepare(raw).withColumn(DROPPED_BY, self.rules.first_failure())
        if not self.precedence:
            return validated
        # Invalid rows are not ranked against valid ones. Salting them keeps null keys from skewing a single task.
        salt = F.when(F.isnotnull(DROPPED_BY), random_salt(validated))
        ranked = flag_latest(
            validated.withColumn("_aside", salt),
            [self.key, "_aside"],
            self.precedence,
            "_chosen",
            may_be_skewed,
        )
        reason = F.coalesce(DROPPED_BY, F.when(~F.col("_chosen"), DUPLICATE))
        return ranked.withColumn(DROPPED_BY, reason).drop("_aside", "_chosen")

    def rebuild(self, raw: DataFrame, table: Table) -> dict[str, int]:
        """Overwrite ``table`` with the cleansed rows and audit columns, and return row counts and drops per rule.

        Drops are counted in a separate scan of only the rule columns. Collecting metrics before the shuffle would be
        cheaper, but would double-count when tasks are retried after an executor is lost.
        """
        audited = with_audit_columns(
            self.refine(raw), _source_layer="bronze", _quality_flag="passed"
        )
        count_exprs = {"rows_in": F.count("*"), **self.rules.drop_counts()}
        version, counts = run_concurrently(
            table.spark,
            lambda: table.replace(audited),
            lambda: measure(self.prepare(raw), count_exprs),
        )
        valid_count = counts["rows_in"] - sum(
            count for name, count in counts.items() if name != "rows_in"
        )
        return {
            **counts,
            f"dropped_{DUPLICATE}": valid_count - version.rows_written,
            "rows_out": version.rows_written,
        }
