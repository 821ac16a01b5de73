"""Readers of landed inputs, payload parsers, legacy wide tables and table sinks."""
