"""Warehouse models (staging views, dimensions, facts and marts), defined as DataFrame transformations."""
