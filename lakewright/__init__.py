"""Layered lakehouse jobs on plain Apache Spark.

The package provides column expressions (``functions``), DataFrame transformations (``operators``), readers and table
storage (``sources``), shared batch and streaming utilities (``loads``, ``streaming``) and per-domain jobs (``plans``).
"""

from lakewright.session import build_session
from lakewright.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
