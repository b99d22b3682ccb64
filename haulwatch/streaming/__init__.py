"""Structured Streaming jobs.

`stages` defines the bronze, silver and gold streams, and `pipeline` runs them together. `feeds`
defines downstream streams that can read from any layer; their logic is in `aggregates`, `sessions`
and `transitions`. All are started through a `runner`, which gives each its own checkpoint.
"""
