"""Declared schemas, table readers, raw-feed cleaning and file sinks."""
