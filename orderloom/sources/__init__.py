"""Data sources and storage: input tables, CSV extracts and the warehouse."""
