"""Structured Streaming versions of the keyed request flows."""

from plie.streaming.streams import attendance_mark_stream, enrolment_counter_stream, tag_session_stream

__all__ = ["attendance_mark_stream", "enrolment_counter_stream", "tag_session_stream"]
