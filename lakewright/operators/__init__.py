"""Skew-safe DataFrame transformations shared across jobs. None sends all rows for a key to a single task."""
