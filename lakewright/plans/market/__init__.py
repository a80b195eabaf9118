"""Market ticks: batch and streaming volume-weighted average prices (VWAP), and price deviation alerts."""
