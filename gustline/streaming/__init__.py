"""Structured Streaming jobs over the wind feed: upsert, hourly power, daily energy."""
