"""Tumbling and sliding window summaries, and reports built on them."""
