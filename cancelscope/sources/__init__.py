"""Readers and writers: the Parquet tables, the CSV feed and the table sink."""

from cancelscope.sources.tables import (
    FEED_TEXT_COLUMNS,
    read_table,
    read_feed,
    read_loaded_tables,
)

__all__ = ["FEED_TEXT_COLUMNS", "read_table", "read_feed", "read_loaded_tables"]
