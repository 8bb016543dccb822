"""Readers for the raw retail feeds, in batch and as file streams."""

from orderflow.sources.tables import (
    FEEDS,
    read_feed,
    stream_feed,
    use_utc,
    work_root,
)

__all__ = ["FEEDS", "read_feed", "stream_feed", "use_utc", "work_root"]
