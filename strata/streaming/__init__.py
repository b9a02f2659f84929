"""Continuous landing of delivered files into Bronze and Silver."""

from strata.streaming.landing import STREAM_SCHEMA, bronze_stream, raw_file_stream, silver_stream
from strata.streaming.stateful import stateful_silver_stream

__all__ = ["STREAM_SCHEMA", "bronze_stream", "raw_file_stream", "silver_stream", "stateful_silver_stream"]
