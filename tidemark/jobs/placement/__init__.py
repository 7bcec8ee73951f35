"""Jobs for rebalancing rows, partitioning by key and measuring skew."""
