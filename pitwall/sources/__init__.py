"""Readers and writers for the telemetry, timing, strategy and request tables."""

from pitwall.sources.tables import (
    read_csv_table, read_table, read_written, write_partitioned, write_table,
)

__all__ = ["read_csv_table", "read_table", "read_written", "write_partitioned", "write_table"]
