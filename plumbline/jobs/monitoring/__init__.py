"""Jobs that monitor the sources of invalid records and data quality trends."""
