"""Readers for the raw feeds and lookups, and writers for warehouse tables."""

from adledger.sources.readers import flatten_search_feed, load_csv, load_ndjson, read_table
from adledger.sources.sinks import overwrite_table, publish_view, write_partitioned

__all__ = [
    "flatten_search_feed",
    "load_csv",
    "load_ndjson",
    "overwrite_table",
    "publish_view",
    "read_table",
    "write_partitioned",
]
