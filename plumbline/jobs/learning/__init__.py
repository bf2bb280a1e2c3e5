"""Jobs that learn thresholds, rules and scores from historical data to detect issues no explicit rule covers."""
