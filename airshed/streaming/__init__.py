"""Structured Streaming jobs: feed ingestion, the daily table and live findings.

All streams keep their progress in a checkpoint folder, so a restarted query
resumes without losing or double-counting a file or a row.
"""

from airshed.streaming.daily import run_daily_stream
from airshed.streaming.findings import run_findings_stream, run_top_stations_stream
from airshed.streaming.ingest import feed_line_stream, run_feed_ingest
from airshed.streaming.live import closing_line, latest_alerts, run_live_alerts, run_live_pairing

__all__ = [
    "closing_line",
    "feed_line_stream",
    "latest_alerts",
    "run_daily_stream",
    "run_feed_ingest",
    "run_findings_stream",
    "run_live_alerts",
    "run_live_pairing",
    "run_top_stations_stream",
]
