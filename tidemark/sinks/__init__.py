"""Output sinks: plain Parquet or text folders that stay consistent across retries and reruns."""
