"""Readers and writers for input tables, broker messages, landed files and stored tables."""
