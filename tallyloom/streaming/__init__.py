"""Structured Streaming jobs. None uses a watermark: late data is resolved by log position, so nothing is dropped."""
