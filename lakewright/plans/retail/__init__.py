"""Retail: a star schema built from a normalised order database."""
