"""Reproducible model training and prediction. Features are built with aggregations and joins; fitting uses MLlib."""
