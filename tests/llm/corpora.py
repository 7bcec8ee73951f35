"""Helpers that build small test corpora. All of their text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import create_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    id key row seq size count origin epoch target node component pivot digest bytes doc variant start spans shard
    block vector score rank payload content first window grade toxic severity n_tokens n_rows kept _salt
""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, any `extra_schema` columns and `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        create_df(
            spark,
            rows,
            "doc_id BIGINT, text STRING" + (extra_schema and f", {extra_schema}"),
        )
    )


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "su",
        "té",
        "vor",
        "ny",
        "ab",
        "ül",
        "zen",
        "pa",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_table_rows(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> list[tuple]:
    return [
        tuple(row)
        for row in spark.read.parquet(f"{data_dir}/{table}.parquet")
        .select(*columns)
        .collect()
    ]
