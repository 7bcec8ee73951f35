"""End-to-end corpus pipeline tests. The offensive word and the benchmark item are synthetic."""

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from tests.compare import row_counter
from tests.frames import create_df
from tests.llm.corpora import documents, replace_random_words, generate_text, words

BENCHMARK_ITEM = generate_text(-1, 25)
CLEAN_ROWS = [(n, generate_text(n + 10, 150), f"source {n % 4}") for n in range(120)]
EDGE_CASE_ROWS = [
    (None, "no id", "source 0"),
    (200, None, None),
    (201, "", "source 1"),
    (202, generate_text(-2, 30_000), None),
]
TOXIC_ROWS = [
    (n, f"{generate_text(n, 70)} grumbix {generate_text(-n, 70)}", "source 0")
    for n in range(300, 330)
]
DUPLICATE_ROWS = [
    (400, CLEAN_ROWS[0][1], "source 1"),
    (401, replace_random_words(CLEAN_ROWS[1][1], 0, 2), "source 2"),
    CLEAN_ROWS[2],
]
CONTAMINATED_ROWS = [(500, f"{generate_text(500, 100)} {BENCHMARK_ITEM}", "source 3")]


def write_corpus(spark, path, rows):
    documents(spark, rows, "source STRING").write.parquet(f"{path}/documents.parquet")
    labels = [
        (row[0], int(row in TOXIC_ROWS)) for row in rows if row not in TOXIC_ROWS[:5]
    ]
    create_df(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{path}/labels.parquet"
    )
    create_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{path}/benchmark.parquet")
    return spark.read.parquet(f"{path}/documents.parquet")


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rows = CLEAN_ROWS + EDGE_CASE_ROWS + TOXIC_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS
    docs = input_df = write_corpus(spark, tmp_path, rows)
    stages, remaining = dict(corpus_pipeline.STAGES), Counter(rows)
    for name, removed in {
        "toxicity": TOXIC_ROWS,
        "near_dedup": DUPLICATE_ROWS,
        "decontamination": CONTAMINATED_ROWS,
    }.items():
        docs, remaining = stages[name](
            spark, docs, str(tmp_path)
        ).checkpoint(), remaining - Counter(removed)
        assert (
            row_counter(docs, "doc_id", "text", "source") == remaining
            and docs.dtypes == input_df.dtypes
        )

    mixed_df = stages["mixing"](spark, docs, str(tmp_path))
    sampled = row_counter(mixed_df, "doc_id", "text", "source")
    assert (
        set(sampled) <= set(remaining)
        and max(sampled.values()) == 2
        and mixed_df.dtypes == input_df.dtypes
    )
    n_sampled_words, n_input_words = (
        sum(len(words(row[1])) for row in counts.elements())
        for counts in (sampled, remaining)
    )
    assert n_sampled_words == pytest.approx(1.5 * n_input_words, abs=15_000)

    exported = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert Counter(row.doc_id for row in exported) == Counter(
        row[0] for row in sampled.elements()
    )
    assert [row.start + row.n_tokens for row in exported] == list(
        accumulate(row.n_tokens for row in exported)
    )


def test_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
