"""Readers, writers and shared working storage for jobs."""
