"""Structured Streaming jobs over pages as they arrive."""

from playlog.streaming.ingest import start_ingest_stream
from playlog.streaming.running import running_totals, start_play_totals

__all__ = ["running_totals", "start_ingest_stream", "start_play_totals"]
