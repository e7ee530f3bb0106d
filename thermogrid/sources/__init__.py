"""Schemas, readers and writers for the input tables and the data lake."""
