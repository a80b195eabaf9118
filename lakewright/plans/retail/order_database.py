"""Table schemas for the normalised order database, limited to the columns the star schema uses."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lakewright.sources.datasets import Dataset

DATASETS = (
    Dataset(
        "lineitem",
        {
            "l_orderkey": "bigint",
            "l_partkey": "bigint",
            "l_suppkey": "bigint",
            "l_linenumber": "int",
            "l_quantity": "double",
            "l_extendedprice": "double",
            "l_discount": "double",
            "l_returnflag": "string",
        },
    ),
    Dataset(
        "orders",
        {"o_orderkey": "bigint", "o_custkey": "bigint", "o_orderdate": "timestamp_ntz"},
    ),
    Dataset(
        "customer",
        {
            "c_custkey": "bigint",
            "c_name": "string",
            "c_nationkey": "int",
            "c_mktsegment": "string",
        },
    ),
    Dataset(
        "supplier", {"s_suppkey": "bigint", "s_name": "string", "s_nationkey": "int"}
    ),
    Dataset(
        "part",
        {
            "p_partkey": "bigint",
            "p_name": "string",
            "p_brand": "string",
            "p_type": "string",
        },
    ),
    Dataset("nation", {"n_nationkey": "int", "n_name": "string", "n_regionkey": "int"}),
    Dataset("region", {"r_regionkey": "int", "r_name": "string"}),
)


class OrderDatabase(NamedTuple):
    """The source tables of the star schema."""

    lineitem: DataFrame
    orders: DataFrame
    customer: DataFrame
    supplier: DataFrame
    part: DataFrame
    nation: DataFrame
    region: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "OrderDatabase":
        return cls(
            **{dataset.name: dataset.read(spark, data_dir) for dataset in DATASETS}
        )
