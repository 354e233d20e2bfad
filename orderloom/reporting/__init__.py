"""Stakeholder reporting: headline metrics and data feeds for charts and dashboards, read from materialized marts."""
