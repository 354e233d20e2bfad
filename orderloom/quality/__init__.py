"""Data quality: declared tests, the warehouse audit, quarantine, integrity checks and monitors."""
