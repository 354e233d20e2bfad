"""Warehouse-level jobs: builds, refreshes, updates and the end-to-end pipeline from landed files to metrics."""
