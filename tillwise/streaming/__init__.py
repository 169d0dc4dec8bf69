"""Incremental and streaming processing of arriving till lines."""
