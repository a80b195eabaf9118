"""Shared streaming utilities: exactly-once micro-batch writes, and replaying a table as a stream."""
