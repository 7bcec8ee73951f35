"""Benchmark decontamination tests. The benchmark questions are synthetic."""

from collections import Counter

from tests.compare import row_counter
from tests.frames import create_df
from tests.llm.corpora import (
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tidemark.llm.decontamination import drop_contaminated, flag_contaminated
from tidemark.llm.jobs import benchmark_leaks

QUESTION_TEMPLATE = (
    "{0} cycles {2} {4} to the market every morning, while {1} walks only {3} {4} along the river."
    " After resting for a while, how much farther than {5} has {6} travelled?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", 12, 3, "km", "Bob", "Alice"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "Which planet has most moons?"),
    (3, "Yes."),
    (4, "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11"),
]


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "item_id BIGINT, text STRING")
    )


def test_flags_only_copies_and_consistent_variants(spark):
    cases = {
        ORIGINAL_QUESTION: (1, False),
        ORIGINAL_QUESTION.upper(): (1, False),
        ORIGINAL_QUESTION.lower().replace(" ", "\n ").replace(",", ""): (1, False),
        ORIGINAL_QUESTION[20:125]: (1, False),
        QUESTION_TEMPLATE.format(
            "Chen", "Dörte", "1,250.5", 1, "miles", "Dörte", "Chen"
        ): (1, True),
        QUESTION_TEMPLATE.format(
            "Mary Ann", "Bob", "twenty-five", "two", "meters", "Bob", "Mary Ann"
        ): (1, True),
        QUESTION_TEMPLATE.format("Chen", "Dana", 7, 2, "miles", "Erin", "Chen"): (
            None,
            None,
        ),
        QUESTION_TEMPLATE.format("Chen", "Chen", 7, 2, "miles", "Chen", "Chen"): (
            None,
            None,
        ),
        QUESTION_TEMPLATE.format("Chen", "Dana", 7, 2, "km", "Dana", "Chen").replace(
            "2 km", "2 hours"
        ): (None, None),
        "to the market every morning": (None, None),
        "which planet has most moons": (2, False),
        "Yes. 5, 7, 9, 11, 13, 15, 17, 19, 21, 23, 25": (None, None),
    }
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 30)}\n{text}\n{generate_text(-n, 30)}")
            for n, text in enumerate(cases)
        ],
    )
    flags = sorted(flag_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS)).collect())
    assert [(row.item_id, row.reparameterised) for row in flags] == list(cases.values())
    assert all(
        row.contaminated == (row.item_id is not None) == (row.n_items == 1)
        for row in flags
    )


def test_items_with_many_parameters_match_in_full(spark):
    format_race = "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who was faster?".format
    format_scores = "{} scored {}, {}, {}; {} scored {}, {}, {}; {} scored {}, {}, {}; {} scored {}, {}, {}.".format

    def format_range(start, count):
        return ", ".join(map(str, range(start, start + count)))

    items = [
        (1, format_race("Tom", 5, 30, "Ann", 8, 50)),
        (
            2,
            format_scores(
                "Tom", 1, 2, 3, "Ann", 4, 5, 6, "Bob", 7, 8, 9, "Liv", 10, 11, 12
            ),
        ),
        (3, f"Find the median of {format_range(1, 30)}."),
    ]
    cases = {
        format_race("Sam", 6, 40, "Eve", 9, 45): (1, 18),
        format_race("Sam", 6, 40, "Sam", 9, 45): (None, None),
        format_scores(
            "Sam", 9, 8, 7, "Eve", 6, 5, 4, "Kim", 3, 2, 1, "Joe", 0, 20, 30
        ): (2, 20),
        f"Find the median of {format_range(100, 30)}.": (3, 34),
        f"Find the median of {format_range(100, 500)}.": (3, 34),
        f"Here is the median of {format_range(100, 30)}.": (None, None),
        format_range(100, 500): (None, None),
    }
    rows = [
        (n, f"{generate_text(n, 30)}\n{text}\n{generate_text(-n, 30)}")
        for n, text in enumerate(cases)
    ]
    flags = flag_contaminated(
        documents(spark, [*rows, (None, rows[3][1])]), benchmark(spark, items)
    )
    expected = [(n, *match) for n, match in enumerate(cases.values())] + [(None, 3, 34)]
    assert row_counter(flags, "doc_id", "item_id", "matched_tokens") == Counter(
        expected
    )


def test_windows_do_not_cross_document_boundaries(spark):
    docs = (
        documents(spark, [(1, "which planet"), (2, "has most moons")])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS)).count() == 2


def test_edge_case_rows(spark):
    clean = [(None, "kalo"), (1, None), (2, ""), (3, "?!"), (4, "mi"), (4, "mi")]
    contaminated = [
        (None, ORIGINAL_QUESTION),
        (4, ORIGINAL_QUESTION),
        (5, f"{generate_text(0, 200_000)} {ORIGINAL_QUESTION}"),
        *[(6, ORIGINAL_QUESTION)] * 400,
    ]
    docs = documents(spark, clean + contaminated)
    items = benchmark(
        spark,
        [*BENCHMARK_ITEMS, *BENCHMARK_ITEMS, (0, ORIGINAL_QUESTION), (None, None)],
    )
    flags = flag_contaminated(docs, items)
    expected = [(row[0], 0, None) for row in clean] + [
        (row[0], 2, 0) for row in contaminated
    ]
    assert row_counter(flags, "doc_id", "n_items", "item_id") == Counter(expected)
    assert row_counter(drop_contaminated(docs, items)) == row_counter(
        documents(spark, clean)
    )


def test_empty_tables(spark):
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_job_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [
        text.casefold()
        for (text,) in read_table_rows(spark, data_dir, "benchmark", "text")
    ]
    rows = read_table_rows(spark, data_dir, "documents", "doc_id", "text")
    expected = Counter(
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in rows
    )
    assert (
        row_counter(benchmark_leaks(spark, data_dir), "doc_id", "contaminated")
        == expected
    )
