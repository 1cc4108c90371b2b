"""Reusable operators: flattening, normalising, checks, merges, hierarchy walks, sketches."""
