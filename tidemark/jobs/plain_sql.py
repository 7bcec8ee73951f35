"""Reference DuckDB queries that the tests use to verify job results."""

from __future__ import annotations

import re
from importlib.resources import files

# CTEs shared by multiple queries, in dependency order. Each has its own file in `steps`.
_SHARED_CTES = (
    "usable_readings",
    "arrived_readings",
    "labelled_readings",
    "reading_fields",
    "parsed_readings",
    "arrived_line_readings",
    "parsed_pairs",
    "delivered_records",
    "newest_state",
    "word_occurrences",
    "routed_tokens",
    "timed_events",
)


def load_sql_query(name: str) -> str:
    """Load a query over the feed tables from `<subject>/<name>.sql`, prepending the shared CTEs it depends on."""
    root = files(__package__)
    query = root.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes: list[str] = []
    for cte_name in reversed(_SHARED_CTES):
        if re.search(rf"\b{cte_name}\b", "\n".join([query, *ctes])):
            ctes.insert(
                0,
                f"{cte_name} AS (\n{root.joinpath(f'steps/{cte_name}.sql').read_text(encoding='utf-8')})",
            )
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"
