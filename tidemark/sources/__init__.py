"""Input sources: stored feeds, text files, inline text, and feeds replayed as streams."""
