"""I/O for input tables, CSV downloads, result folders and keyed tables with upsert support."""
