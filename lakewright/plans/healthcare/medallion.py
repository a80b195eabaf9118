"""End-to-end healthcare pipeline: runs bronze, silver and gold in order and can resume between layers."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.shaping import union_by_name
from lakewright.operators.summaries import count_rows_and_keys
from lakewright.plans.healthcare.bronze import BronzeLayer
from lakewright.plans.healthcare.gold import ClaimsStarSchema
from lakewright.plans.healthcare.silver import SilverLayer
from lakewright.session import run_concurrently
from lakewright.sources.control import FAILED
from lakewright.sources.table import Table
from lakewright.sources.warehouse import Warehouse

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Sources:
    """Pipeline inputs: the typed patient register and the folders containing the two daily CSV exports."""

    patients: DataFrame
    claims_folder: str
    appointments_folder: str


class MedallionPipeline:
    """Orchestrates the layers. Each has its own folder and reads only the previous layer's tables, so it can run alone.

    Only bronze requires ``sources``. With ``strict``, a claim with no matching dimension row fails the gold layer.
    """

    def __init__(
        self, warehouse: Warehouse, sources: Sources | None = None, strict: bool = False
    ):
        self.warehouse = warehouse
        self.sources = sources
        self.strict = strict
        self.bronze = BronzeLayer(warehouse)
        self.silver = SilverLayer(warehouse)
        self.gold = ClaimsStarSchema(warehouse)
        self.log = warehouse.run_log("medallion", {"layer": "string"})

    def run(self, resume: bool = False) -> None:
        """Run the layers in order. Failures are logged and re-raised so that downstream layers do not run.

        With ``resume``, a failed or interrupted run continues from its first incomplete layer.
        """
        for layer in self.pending_layers() if resume else LAYERS:
            self.run_layer(layer)

    def pending_layers(self) -> tuple[str, ...]:
        """Return the layers the latest run did not complete, or all layers if there is nothing to resume."""
        last_run = self.log.last_run()
        if last_run is None:
            return LAYERS
        num_completed = LAYERS.index(last_run["layer"]) + (
            last_run["run_status"] != FAILED
        )
        return LAYERS[num_completed:] or LAYERS

    def run_layer(self, layer: str) -> None:
        """Run one of the ``LAYERS`` and record it in the run log."""
        build_layer = {
            "bronze": self._load_bronze,
            "silver": self._rebuild_silver,
            "gold": self._rebuild_gold,
        }[layer]
        with self.log.run(layer=layer):
            build_layer()

    def ledger(self) -> DataFrame:
        """Return row and distinct key counts for all eleven tables. The two counts must match in silver and gold."""
        dimensions = [
            (dimension.table, dimension.surrogate_key)
            for dimension in self.gold.dimensions
        ]
        tables_by_layer = {
            "bronze": _get_tables_with_keys(self.bronze),
            "silver": _get_tables_with_keys(self.silver),
            "gold": [*dimensions, (self.gold.fact, "claim_id")],
        }
        return union_by_name(
            _count_layer_rows(layer, tables)
            for layer, tables in tables_by_layer.items()
        )

    def _load_bronze(self) -> None:
        if self.sources is None:
            raise ValueError("The bronze layer needs sources")
        run_concurrently(
            self.warehouse.spark,
            partial(self.bronze.load_patients, self.sources.patients),
            partial(self.bronze.load_claims, self.sources.claims_folder),
            partial(self.bronze.load_appointments, self.sources.appointments_folder),
        )

    def _rebuild_silver(self) -> None:
        self.silver.rebuild(
            self.bronze.patients.read(),
            self.bronze.claims.read(),
            self.bronze.appointments.read(),
        )

    def _rebuild_gold(self) -> None:
        claims = self.silver.claims.read()
        self.gold.rebuild_dimensions(
            self.silver.patients.read(), claims, self.silver.appointments.read()
        )
        self.gold.rebuild_fact(claims, self.strict)


def _get_tables_with_keys(layer: BronzeLayer | SilverLayer) -> list[tuple[Table, str]]:
    return [
        (layer.patients, "patient_id"),
        (layer.claims, "claim_id"),
        (layer.appointments, "appointment_id"),
    ]


def _count_layer_rows(layer: str, tables: list[tuple[Table, str]]) -> DataFrame:
    counts = count_rows_and_keys(
        {table.name: (table.read(), key) for table, key in tables}
    )
    return counts.select(
        "table_name", F.lit(layer).alias("layer"), "row_count", "distinct_keys"
    )
