"""Readers and writers of the raw and derived tables."""

from tillwise.sources.tables import (
    RAW_SCHEMAS,
    load_dataset,
    read_raw,
    read_table,
)
from tillwise.sources.sinks import checkpoint_dir, materialize, write_table

__all__ = [
    "RAW_SCHEMAS",
    "checkpoint_dir",
    "load_dataset",
    "materialize",
    "read_raw",
    "read_table",
    "write_table",
]
