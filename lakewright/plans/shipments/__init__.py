"""Freight shipment pipelines: nightly incremental load, streaming upsert, status history and source monitoring."""
