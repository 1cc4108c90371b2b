"""Analyses over the stored tables and the load jobs, as DataFrame plans."""
