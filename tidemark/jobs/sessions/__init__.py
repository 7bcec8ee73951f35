"""Session window jobs that group each key's events into periods of activity."""
