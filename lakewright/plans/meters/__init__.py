"""Smart meters: spike detection, billable usage and per-meter data quality rules."""
