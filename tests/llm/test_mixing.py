import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.compare import row_counter
from tests.llm.corpora import documents, generate_text, read_table_rows, words
from tidemark.llm.jobs import source_mix
from tidemark.llm.mixing import mix_sources

SOURCES = ["hot"] * 6 + ["small", "Ünï", None, "unwanted"]
ROWS = [
    (doc_id, generate_text(doc_id, 5 + doc_id % 30), SOURCES[doc_id % 10])
    for doc_id in range(600)
]
WEIGHTS = {"hot": 3, "small": 5, "Ünï": 1, None: 1}


def create_corpus_df(spark, rows):
    return documents(spark, rows, "source STRING")


def compute_expected_targets(sizes, weights, budget, epochs):
    """Allocate the budget by weight, capping sources and redistributing the excess until none exceeds its limit."""
    targets = {}
    while uncapped := [
        source for source in sizes if source not in targets and weights.get(source)
    ]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: epochs * sizes[source]
            for source in uncapped
            if scale * weights[source] > epochs * sizes[source]
        }
        targets |= capped or {source: scale * weights[source] for source in uncapped}
    return {source: targets.get(source, 0) for source in sizes}


def assert_source_shares(shares, rows, weights, budget_share, epochs):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_size = max(len(words(text)) for _, text, _ in rows)
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = compute_expected_targets(
        sizes, weights, budget_share * sizes.total(), epochs
    )
    assert Counter((row.doc_id, row.size) for row in shares) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    for row in shares:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and row.copies <= epochs
        sampled_sizes[row.source] += row.taken
    assert abs(sampled_sizes.total() - sum(targets.values())) <= max_doc_size / 2
    assert all(
        abs(sampled_sizes[source] - target) <= 2 * max_doc_size
        for source, target in targets.items()
    )


@pytest.mark.parametrize(("share", "epochs"), [(0.5, 1), (1.5, 2), (9, 3)])
def test_sources_reach_redistributed_targets(spark, share, epochs):
    mix = mix_sources(
        create_corpus_df(spark, ROWS), WEIGHTS, budget_share=share, max_epochs=epochs
    )
    assert_source_shares(mix.shares().collect(), ROWS, WEIGHTS, share, epochs)


def test_schedule_follows_weighted_fair_queueing(spark):
    mix = mix_sources(
        create_corpus_df(spark, ROWS), WEIGHTS, budget_words=15_000, max_epochs=2
    )
    schedule = mix.schedule().orderBy("start").collect()
    targets = dict(row_counter(mix.shares(), "source", "target").keys())
    assert [row.start for row in schedule] == list(
        accumulate((row.size for row in schedule[:-1]), initial=0)
    )
    assert [row.finish for row in schedule] == sorted(row.finish for row in schedule)
    rows_by_source = defaultdict(list)
    for row in schedule:
        rows_by_source[row.source].append(row)
        assert row.finish == pytest.approx(
            sum(entry.size for entry in rows_by_source[row.source])
            / targets[row.source]
        )
    first_epoch = [row.doc_id for row in rows_by_source["hot"][:360]]
    assert (
        first_epoch
        != sorted(first_epoch)
        == [row[0] for row in ROWS if row[2] == "hot"]
    )


def test_mix_depends_on_seed_but_not_partition_count(spark):
    def collect_schedule(session, seed):
        return row_counter(
            mix_sources(
                create_corpus_df(session, ROWS), WEIGHTS, budget_share=0.4, seed=seed
            ).schedule()
        )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    assert (
        collect_schedule(other_session, 0)
        == collect_schedule(spark, 0)
        != collect_schedule(spark, 1)
    )


def test_edge_case_rows(spark):
    edge_cases = [
        (None, "no id", "a"),
        (1, None, "a"),
        (2, "", "empty"),
        (3, " \t\n", None),
        (4, "a\xa0b c", None),
    ]
    rows = [
        *edge_cases,
        *[(5, "same row", "a")] * 3,
        (5, "same id", "b"),
        (6, "long " * 200_000, "b"),
    ]
    docs = create_corpus_df(spark, rows)
    weights = {"a": 1, "b": 1, "empty": 1, None: 1}
    mix = mix_sources(docs, weights, budget_share=2, max_epochs=2)
    assert_source_shares(mix.shares().collect(), rows, weights, 2, 2)
    assert mix.documents().dtypes == docs.dtypes
    assert row_counter(mix.documents(), "doc_id", "text", "source") == Counter(
        row for row in 2 * rows if words(row[1])
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = mix_sources(create_corpus_df(spark, rows), WEIGHTS)
    assert (
        row_counter(mix.shares(), "target", "taken") == Counter([(0.0, 0)] * len(rows))
        and mix.documents().isEmpty()
    )


def test_job_assigns_weights_in_name_order_without_python_workers(spark, data_dir):
    rows = read_table_rows(spark, data_dir, "documents", "doc_id", "text", "source")
    shares = source_mix(spark, data_dir)
    weights = {
        source: (5, 2, 1)[rank % 3]
        for rank, source in enumerate(sorted({row[2] for row in rows}))
    }
    assert_source_shares(shares.collect(), rows, weights, 1.5, 2)
    assert not re.search(
        "Python|Arrow|Pandas", shares._jdf.queryExecution().executedPlan().toString()
    )
