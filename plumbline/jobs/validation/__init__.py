"""Jobs that run validation suites and report the results."""
