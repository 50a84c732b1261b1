"""Incremental loading of export files as they arrive (Structured Streaming)."""
