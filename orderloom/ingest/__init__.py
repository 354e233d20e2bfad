"""CSV ingestion into the raw schema, from full extract files or a table of landed records."""
