"""Counts, sums and averages per account."""
