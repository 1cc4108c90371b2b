"""Scans and sinks: stored tables, feed documents, fetch logs, databases."""
