"""Reading raw feeds and file listings, and reading and writing the daily table."""

from airshed.sources.feeds import read_feed_csv, select_feed_rows
from airshed.sources.files import (
    feed_file_counts,
    list_files,
    raw_folder_manifest,
    raw_folder_size,
    select_feed_files,
)
from airshed.sources.store import publish_daily, read_daily, write_daily

__all__ = [
    "feed_file_counts",
    "list_files",
    "publish_daily",
    "raw_folder_manifest",
    "raw_folder_size",
    "read_daily",
    "read_feed_csv",
    "select_feed_files",
    "select_feed_rows",
    "write_daily",
]
