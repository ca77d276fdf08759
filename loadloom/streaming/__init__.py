"""Structured Streaming jobs that incrementally update tables as load files arrive."""
