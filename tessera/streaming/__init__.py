"""Structured Streaming jobs.  Each takes any streaming DataFrame of the right shape; the
``run_*`` helpers drive them over a folder of Parquet files with ``availableNow`` triggers,
a checkpoint folder, and idempotent per-batch sinks."""
