"""Structured Streaming jobs over the arriving order, courier and purchase feeds."""
