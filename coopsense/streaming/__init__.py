"""Live scoring of new readings with Structured Streaming."""

from coopsense.streaming.live import LiveScorer, every, follow_readings, land_backlog, run_stream, seed_context

__all__ = ["LiveScorer", "every", "follow_readings", "land_backlog", "run_stream", "seed_context"]
