"""Jobs that run scenarios by name and process a log of job requests."""
