"""Readers and writers for input tables, JSON messages, replayed archives and stored results."""
