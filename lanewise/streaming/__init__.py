"""Structured Streaming jobs over the live bus feed.

``landing`` decodes bus messages and applies the lateness rule per message; the
metric queries in ``metrics`` read the landed stream with event-time watermarks and
windowed state, each with its own checkpoint and sink.
"""
