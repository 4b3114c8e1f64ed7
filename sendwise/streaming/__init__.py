"""Incremental preparation of contact-log files as they arrive."""

from sendwise.streaming.feature_stream import run_feature_stream, start_feature_stream

__all__ = ["run_feature_stream", "start_feature_stream"]
