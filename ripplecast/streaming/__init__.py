"""Structured Streaming jobs that keep tables and result folders up to date."""
