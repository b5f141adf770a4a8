"""Readers and writers for input tables, the raw store, CSV and JSON price files, and published outputs."""
