"""Structured Streaming jobs: keyed state, side outputs and restartable sinks."""
