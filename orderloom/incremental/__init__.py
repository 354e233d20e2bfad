"""Incremental table updates and history tracking."""
