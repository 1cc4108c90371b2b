"""Structured Streaming jobs: fetch health, latest ranking per competitor, live rankings load."""
