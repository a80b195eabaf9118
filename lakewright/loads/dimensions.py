"""Star schemas: dimensions with surrogate keys, and the fact tables that reference them."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.operators.joins import lookup_join
from lakewright.operators.numbering import add_row_numbers
from lakewright.operators.shaping import with_audit_columns, drop_audit_columns
from lakewright.operators.summaries import measure
from lakewright.session import run_concurrently, staged
from lakewright.sources.table import Table
from lakewright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class IntegrityError(ValueError):
    """Raised when a table violates a key constraint."""


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per ``natural_key``, identified by ``surrogate_key``."""

    warehouse: Warehouse
    table: Table
    natural_key: str
    surrogate_key: str

    @classmethod
    def at(
        cls, warehouse: Warehouse, name: str, natural_key: str, surrogate_key: str
    ) -> "Dimension":
        """Return the dimension backed by the table ``name``, which need not exist yet."""
        return cls(
            warehouse,
            warehouse.table(name, keys=[natural_key], buckets=1),
            natural_key,
            surrogate_key,
        )

    def read(self) -> DataFrame:
        """Read the members and their keys, without audit columns."""
        return drop_audit_columns(self.table.read())

    def rebuild(self, members: DataFrame) -> None:
        """Overwrite the dimension, assigning keys to new members deterministically in natural key order.

        Existing members keep their surrogate keys, so fact tables remain valid until they are rebuilt too.
        """
        with self.warehouse.working():
            if not self.table.exists():
                self.store(
                    add_row_numbers(members, self.surrogate_key, self.natural_key)
                )
                return
            matched = members.join(
                self.read().select(self.natural_key, self.surrogate_key),
                self.natural_key,
                "left",
            )
            self.store(
                self._number_arrivals(
                    staged(matched.select(self.surrogate_key, *members.columns))
                )
            )

    def store(self, keyed_members: DataFrame) -> None:
        """Overwrite the dimension with already keyed rows. Raises ``IntegrityError`` on null or duplicate keys."""
        high_water_mark = F.greatest(
            F.max(self.surrogate_key), F.lit(self._greatest_key())
        )
        self.table.replace(
            with_audit_columns(keyed_members),
            measures={"greatest_key": high_water_mark},
            check=self._check_keys,
        )

    def refresh(self, members: DataFrame) -> DataFrame:
        """Upsert members into the dimension (SCD type 1) and return all rows with their ``change_kind``.

        Existing members are updated and keep their key, new members get keys above the high-water mark, and members
        missing from the input are retained. The change kind of each surrogate key is written to a ``checks/`` table.
        """
        tracked_columns = [name for name in members.columns if name != self.natural_key]
        existing = self.read().select(
            self.surrogate_key,
            self.natural_key,
            F.struct(*tracked_columns).alias("_old"),
        )
        incoming = members.select(
            self.natural_key, F.struct(*tracked_columns).alias("_new")
        )
        change_kind = (
            F.when(F.isnull("_old"), "inserted")
            .when(F.isnull("_new"), "retained")
            .when(F.equal_null("_old", "_new"), "unchanged")
            .otherwise("updated")
        )
        merged = existing.join(incoming, self.natural_key, "full").withColumn(
            "_values", F.coalesce("_new", "_old")
        )
        compared = merged.select(
            self.surrogate_key,
            self.natural_key,
            "_values.*",
            change_kind.alias("change_kind"),
        )
        with self.warehouse.working():
            refreshed = self._number_arrivals(staged(compared))
            upserts = with_audit_columns(
                refreshed.filter("change_kind IN ('inserted', 'updated')").drop(
                    "change_kind"
                )
            )
            change_log = refreshed.select(self.surrogate_key, "change_kind")
            _, change_log = run_concurrently(
                self.warehouse.spark,
                lambda: self.table.upsert(upserts),
                lambda: self.warehouse.store(
                    f"checks/{self.table.name}_changes", change_log
                ),
            )
        return self.read().join(change_log, self.surrogate_key)

    def _number_arrivals(self, df: DataFrame) -> DataFrame:
        """Assign the next available surrogate keys to rows that have none."""
        new_members = df.filter(F.isnull(self.surrogate_key)).drop(self.surrogate_key)
        keyed = add_row_numbers(
            new_members,
            self.surrogate_key,
            self.natural_key,
            start=self._greatest_key() + 1,
        )
        return df.filter(F.isnotnull(self.surrogate_key)).unionByName(keyed)

    def _greatest_key(self) -> int:
        """Return the highest surrogate key ever assigned, including to deleted members, or 0 if there is none."""
        if not self.table.exists():
            return 0
        max_stored_key = self.read().agg(F.max(self.surrogate_key)).first()[0]
        return max(
            max_stored_key or 0, self.table.current().measures.get("greatest_key", 0)
        )

    def _check_keys(self, df: DataFrame) -> None:
        distinct_counts = {
            key: F.count_distinct(key) for key in (self.natural_key, self.surrogate_key)
        }
        counts = measure(df, {"rows": F.count("*"), **distinct_counts})
        if len(set(counts.values())) > 1:
            raise IntegrityError(
                f"{self.table.name} needs one row per key, but has {counts}"
            )


def resolve_surrogate_keys(
    facts: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Add each dimension's surrogate key by joining on its natural key. Unmatched rows get null."""
    resolved = facts
    for dimension in dimensions:
        key_lookup = dimension.read().select(
            dimension.natural_key, dimension.surrogate_key
        )
        resolved = lookup_join(
            resolved, key_lookup, [dimension.natural_key], key_source=facts
        )
    return resolved


def join_dimension_attributes(
    facts: DataFrame, attributes: Mapping[Dimension, Sequence[str]]
) -> DataFrame:
    """Add dimension attributes, given as SQL expressions, using a star join on the surrogate keys.

    Orphan rows are kept with null attributes.
    """
    enriched = facts
    for dimension, expressions in attributes.items():
        members = dimension.read().selectExpr(dimension.surrogate_key, *expressions)
        enriched = lookup_join(
            enriched, members, [dimension.surrogate_key], key_source=facts
        )
    return enriched


def orphan_count_exprs(foreign_keys: Sequence[str]) -> dict[str, Column]:
    """Return an ``orphans_<key>`` aggregate per foreign key, counting the fact rows where it is null."""
    return {f"orphans_{key}": F.count_if(F.isnull(key)) for key in foreign_keys}


def check_orphan_counts(
    fact_name: str, counts: Mapping[str, int], strict: bool
) -> None:
    """Warn about orphan rows, or raise ``IntegrityError`` if ``strict``."""
    violations = {name: count for name, count in counts.items() if count}
    if violations and strict:
        raise IntegrityError(
            f"{fact_name} has rows without a dimension member: {violations}"
        )
    if violations:
        logger.warning(
            "%s has rows without a dimension member: %s", fact_name, violations
        )


def build_orphan_report(
    facts: DataFrame, source_columns: Mapping[str, str], row_id: str, max_examples: int
) -> DataFrame:
    """Report orphan counts for each foreign key in ``source_columns``, which maps it to its source column.

    Orphans are split into rows with a null source value and rows whose value is missing from the dimension. The
    ``examples`` column lists the smallest orphan ``row_id`` values, up to ``max_examples``.
    """
    null_keys = F.array_compact(
        F.array(*(F.when(F.isnull(key), key) for key in source_columns))
    )
    key_stats = (
        F.struct(
            F.lit(key).alias("foreign_key"),
            F.count("*").alias("fact_rows"),
            F.count_if(F.isnull(key)).alias("orphan_rows"),
            F.count_if(F.isnull(key) & F.isnull(source)).alias("null_source_rows"),
            F.count_if(F.isnull(key) & F.isnotnull(source)).alias("unmatched_rows"),
            F.count_if(
                F.expr(" AND ".join(f"{name} IS NOT NULL" for name in source_columns))
            ).alias("complete_rows"),
        )
        for key, source in source_columns.items()
    )
    counts = facts.agg(F.array(*key_stats).alias("per_key")).select(F.inline("per_key"))
    examples = (
        facts.select(F.explode(null_keys).alias("foreign_key"), row_id)
        .withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy("foreign_key").orderBy(row_id)),
        )
        .filter(F.col("_rank") <= max_examples)
        .groupBy("foreign_key")
        .agg(F.sort_array(F.collect_list(row_id)).alias("examples"))
    )
    return counts.join(examples, "foreign_key", "left").withColumn(
        "examples", F.coalesce("examples", F.array())
    )
