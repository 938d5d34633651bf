"""Structured Streaming jobs that keep tables current while delivery files arrive."""
