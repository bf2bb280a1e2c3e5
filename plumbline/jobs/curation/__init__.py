"""Jobs that act on validation results and maintain curated tables for downstream consumers."""
