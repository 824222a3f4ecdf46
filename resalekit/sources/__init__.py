"""Readers of stored tables and raw formats, and writers of sinks."""
