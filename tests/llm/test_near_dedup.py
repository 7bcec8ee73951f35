import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.compare import row_counter
from tests.frames import create_df
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    read_table_rows,
    words,
)
from tidemark.llm import near_dedup
from tidemark.llm.components import connected_components
from tidemark.llm.jobs import near_duplicates
from tidemark.llm.minhash import MinHashConfig
from tidemark.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tidemark.llm.staging import GroupStats


def shingles(text):
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_dedup(rows, threshold_pct):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in sets}
    for a, b in combinations(sets, 2):
        if (
            b not in clusters[a]
            and sets[a]
            and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
        ):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return Counter(
        (doc_id, len(sets[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    )


@pytest.mark.parametrize("shared", [700, 850, 950, 990])
def test_odd_sketches_are_unbiased_with_lower_variance_at_higher_similarity(shared):
    config = MinHashConfig(0.85)
    elements = np.random.default_rng(0).integers(0, 2**64, (300, 1000), np.uint64)
    n_exclusive = (1000 - shared) // 2
    left, right = (
        config.signatures(list(sets))[1]
        for sets in (elements[:, n_exclusive:], elements[:, :-n_exclusive])
    )
    estimates = np.diag(config.estimates(left, right))
    assert estimates.mean() == pytest.approx(shared / 1000, abs=0.01)
    assert estimates.std() < 0.075 * (1 - shared / 1000) ** 0.5
    assert shared < 850 or (estimates >= config.min_estimate).all()


@pytest.mark.parametrize(("percent", "tile_size"), [(80, 128), (85, 9)])
def test_hot_buckets_with_pairs_above_and_below_threshold(
    spark, as_if_large, percent, tile_size
):
    rng = random.Random(percent)
    texts = [generate_text(0, 120)]
    for seed in range(350):
        texts.append(
            replace_random_words(
                rng.choice([texts[0], *texts[-5:]]), seed, rng.choice([0, 1, 2, 3, 3])
            )
        )
    rng.shuffle(texts)
    rows = list(
        enumerate(
            [
                *texts,
                *(generate_text(n, 60) for n in range(1, 40)),
                *[generate_text(-1, 40)] * 300,
            ]
        )
    )
    result_df = find_near_duplicates(
        documents(spark, rows), MinHashConfig(percent / 100), tile_size=tile_size
    )
    assert row_counter(result_df) == brute_force_dedup(rows, percent)


@pytest.mark.parametrize("with_bare_boilerplate", [False, True])
def test_pages_sharing_boilerplate_are_not_compared_pairwise(
    spark, monkeypatch, with_bare_boilerplate
):
    boilerplate = generate_text(0, 104)
    tile_row_counts = []
    remaining_tiles = near_dedup._remaining_tiles
    rows = [
        (n, " ".join([boilerplate, *(f"own{n}x{i}" for i in range(15))]))
        for n in range(3000)
    ]

    def spy_remaining_tiles(*args):
        tile_row_counts.append(remaining_tiles(*args).count())
        return remaining_tiles(*args)

    monkeypatch.setattr(near_dedup, "_remaining_tiles", spy_remaining_tiles)
    docs = documents(spark, rows + [(3000, boilerplate)] * with_bare_boilerplate)
    assert find_near_duplicates(docs, MinHashConfig(0.85)).filter("kept").count() == (
        1 if with_bare_boilerplate else 3000
    )
    assert (
        tile_row_counts[0] <= 3000 * MinHashConfig(0.85).n_bands * with_bare_boilerplate
    )


def test_document_in_hot_bucket_matches_its_only_duplicate_in_another_bucket(spark):
    config = MinHashConfig(0.8)
    boilerplate = generate_text(0, 84)

    def get_buckets(*texts):
        return set(config.signatures(config.shingle_sets(texts))[0].ravel().tolist())

    # Find an article (40% boilerplate) that shares an LSH bucket with the pages while its truncated copy shares none.
    # In every bucket containing both article and copy, the pivot is below the similarity threshold for each.
    for seed in range(1, 500):
        article = f"{boilerplate} {generate_text(seed, 120)}"
        truncated = article.split(" ", 30)[-1]
        pivots = [f"{truncated} {generate_text(1000 + n, 50)}" for n in range(20)]
        hot_buckets = get_buckets(boilerplate)
        shared_buckets = get_buckets(article) & get_buckets(truncated)
        if (
            hot_buckets & get_buckets(article)
            and not hot_buckets & get_buckets(truncated, *pivots)
            and shared_buckets <= get_buckets(*pivots)
        ):
            break
    else:
        pytest.fail("no article falls into such buckets")
    pages = [f"{boilerplate} {generate_text(2000 + n, 15)}" for n in range(600)]
    rows = list(enumerate([*pivots, *pages, article, truncated]))
    expected = brute_force_dedup(rows, 80)
    assert (621, 170, 620, False) in expected
    assert row_counter(find_near_duplicates(documents(spark, rows), config)) == expected


def test_threshold_and_shingling_edge_cases(spark):
    def make_numbered_words(prefix, count):
        return " ".join(f"{prefix}{number}" for number in range(count))

    at_threshold = [make_numbered_words("a", 24), make_numbered_words("a", 21)]
    below_threshold = [make_numbered_words("b", 23), make_numbered_words("b", 20)]
    short_texts = [
        "One two",
        "one\tTWO\n",
        "one two three",
        "É",
        "é",
        "one\xa0two",
        "x " * 5,
        "x " * 50,
        "x " * 4,
    ]
    rows = list(enumerate([*at_threshold, *below_threshold, *short_texts]))
    assert row_counter(
        find_near_duplicates(documents(spark, rows), MinHashConfig(0.85))
    ) == brute_force_dedup(rows, 85)


def test_edge_case_rows(spark):
    long_text = generate_text(0, 150_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (-5, "twice"),
        (6, "Twice"),
        (7, long_text),
        (8, replace_random_words(long_text, 0, 90)),
    ]
    docs = documents(spark, [*rows, (-5, "twice"), (None, "twice")])
    extra_expected = Counter([(-5, 1, -5, True), (None, 1, None, True)])
    assert (
        row_counter(find_near_duplicates(docs))
        == brute_force_dedup(rows, 80) + extra_expected
    )
    assert row_counter(drop_near_duplicates(docs)) == row_counter(
        documents(spark, [*rows[:5], rows[6], (None, "twice")])
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_of_long_path_and_large_star(spark, as_if_large):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (9000, 9000),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 1000) for node in [*range(1001, 3000), 5000]
    ]
    assert row_counter(
        connected_components(create_df(spark, edges, "a BIGINT, b BIGINT"))
    ) == Counter(expected)


def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "50")
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS k")
    joined_df = GroupStats(
        skewed_df.groupBy("k").count().toDF("k", "n_rows"), "k"
    ).join(skewed_df, "id")
    partition_sizes = row_counter(joined_df.selectExpr("spark_partition_id()"))
    assert partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 3000


def test_job_matches_brute_force_dedup(spark, data_dir):
    rows = read_table_rows(spark, data_dir, "documents", "doc_id", "text")
    assert row_counter(near_duplicates(spark, data_dir)) == brute_force_dedup(rows, 85)
