"""Structured Streaming jobs whose output survives restarts.

Jobs use Spark's built-in streaming aggregation and state store where these give the required
result (`native`). Per-event results depend on row order within a micro-batch, so those jobs run
the batch operators in `foreachBatch`. This also lets them split a hot key across tasks, which
a per-key state function cannot do. They persist open windows in tables, and per-key totals in
the state store (`totals`).
"""
