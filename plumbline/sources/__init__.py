"""Data sources and sinks: files, input tables, persisted tables and working directories."""
