"""Jobs that route values to the valid, negative and invalid outputs."""
