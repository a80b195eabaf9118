"""Parquet inputs with a declared schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


@dataclass(frozen=True)
class Dataset:
    """An input table stored as ``<name>.parquet`` (a file or a folder) in a data folder.

    An explicit schema avoids scanning file footers for schema inference and gives streaming reads a fixed schema.
    """

    name: str
    types: dict[str, str]

    @classmethod
    def of_text(cls, name: str, columns: str) -> "Dataset":
        """Create a dataset of string columns from whitespace-separated column names."""
        return cls(name, dict.fromkeys(columns.split(), "string"))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return to_schema_ddl(self.types)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def read_stream(
        self, spark: SparkSession, folder: str, batch_bytes: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame over the Parquet files that arrive in ``folder``."""
        return (
            create_rate_limited_reader(spark, batch_bytes)
            .schema(self.schema)
            .parquet(folder)
        )


def create_rate_limited_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    """Create a stream reader that processes a backlog in micro-batches of about ``batch_bytes``, skipping no files."""
    return (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if batch_bytes
        else spark.readStream
    )


def to_schema_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
