"""Incremental loads (Structured Streaming file sources) and the lookback refresh."""

from adledger.streaming.incremental import (
    append_new_files,
    append_new_search_files,
    incremental_daily_refresh,
    refresh_lookback,
)

__all__ = ["append_new_files", "append_new_search_files", "incremental_daily_refresh", "refresh_lookback"]
