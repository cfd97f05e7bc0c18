"""Structured Streaming readers, sinks, stateful operators and jobs."""
