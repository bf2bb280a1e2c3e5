"""Ingestion jobs for raw CSV lines, JSON messages, other file formats and manifests."""
