"""Jobs grouped by business domain.

Each domain's modules define its jobs as functions of DataFrames and a ``Warehouse``. ``queries`` runs them from
scratch on a directory of Parquet tables, as functions of ``(spark, data_dir)``, and ``sql`` provides equivalent
DuckDB reference queries for the tests.
"""
