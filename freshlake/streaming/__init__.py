"""Structured Streaming: ingest each landing file once, and keep current state fresh."""

from freshlake.streaming.current_state import stream_current_state
from freshlake.streaming.ingest import ingest_new_files, json_landing_stream, landed_stream

__all__ = ["stream_current_state", "ingest_new_files", "json_landing_stream", "landed_stream"]
