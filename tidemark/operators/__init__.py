"""Composable `DataFrame -> DataFrame` transformations.

Operators share these column conventions so that they can be chained with `DataFrame.transform`:

* lines: `seq` (unique arrival sequence number) and `line`;
* readings: `seq`, one or more key columns (`sensor` by default), `t` (epoch seconds) and `val`;
* pairs: `seq`, one or more key columns (`account` by default) and `val`;
* summaries: the key columns, `window_start`, `window_end`, `n`, `total` and `max_value`.
"""
