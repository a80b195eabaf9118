"""Carrier tracking: flatten nested JSON snapshots into shipments, legs and events, and raise delay alerts."""
