import sys
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import model
from tests.compare import row_counter
from tests.frames import create_df, create_lines_df, create_readings_df
from tidemark.functions.text import WHITESPACE, utf16_length
from tidemark.operators import parsing

# Synthetic fragments for generating deliberately malformed lines.
WHITESPACE_LOOKALIKES = st.sampled_from(
    ["\x00", "\x07", "\x85", chr(0x200B), chr(0xFEFF), "\n"]
)
PADDING = (
    st.text(f" \t\x1c\xa0{chr(0x2009)}{chr(0x3000)}", max_size=2)
    | WHITESPACE_LOOKALIKES
)
BOUNDARY_VALUES = [
    sign * limit for limit in (2**31, 2**63, 9 * 10**12) for sign in (1, -1)
]
NUMBERS = st.integers(-20, 20).map(str) | st.sampled_from(
    [
        "",
        "+",
        "-",
        "+7",
        "-0",
        "0" * 30 + "7",
        "1.5",
        "1e3",
        "0x10",
        "1_0",
        "- 6",
        "5L",
        "٣",
        "NaN",
    ]
    + [str(limit + offset) for limit in BOUNDARY_VALUES for offset in (-1, 0, 1)]
)
FIELDS = st.tuples(
    PADDING, NUMBERS | st.sampled_from(["k", "K", '"a', "cold room", "温度"]), PADDING
).map("".join)
CSV_LINES = st.lists(FIELDS, min_size=2, max_size=4).map(",".join) | FIELDS | st.none()
TEXTS = st.text("aAzZ09_ ,'\t\n\r\x0b\x1f\xa0\x85 \u3000éÉßKİΣ🌀", max_size=25)

batch_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def test_whitespace_matches_listed_control_chars_and_unicode_category_z():
    assert set(WHITESPACE) == set(
        filter(model.is_space, map(chr, range(sys.maxunicode + 1)))
    )


def test_parse_readings_requires_exactly_three_fields_and_allows_empty_key(spark):
    valid_lines = ["k , 1 , 2", ",1,2", "k,-1,+2", "\ufeffk\t,\xa0007,-0\u3000"]
    malformed_lines = [
        "k,1",
        "k,1,2,",
        "k,1.5,2",
        "k,1,2147483648",
        '"a,b",1,2',
        "k,9000000000001,1",
        "k,1,2\x07",
        "",
        None,
    ]
    parsed_df = parsing.parse_readings(
        create_lines_df(spark, valid_lines + malformed_lines)
    )
    assert row_counter(parsed_df) == Counter(
        [(0, "k", 1, 2), (1, "", 1, 2), (2, "k", -1, 2), (3, "\ufeffk", 7, 0)]
    )


def test_parse_key_values_ignores_extra_fields_and_requires_key(spark):
    parsed_df = parsing.parse_key_values(
        create_lines_df(spark, ["k,1,extra", " K\t, -2 ", ",1", "k", "k,1.5", None])
    )
    assert row_counter(parsed_df) == Counter([(0, "k", 1), (1, "K", -2)])


def test_validation_reports_first_matching_rejection_reason(spark):
    expected_reasons = {
        None: "blank",
        "\xa0\t": "blank",
        "k,x": "field_count",
        "k,1,2,": "field_count",
        ",,": "bad_time",
        "k,x,y": "bad_time",
        "k,-9223372036854775808,1": "bad_time",
        "k,9000000000000,2147483648": "bad_value",
        ",9000000000000,1": None,
    }
    validated_df = parsing.validate_reading_lines(
        create_lines_df(spark, expected_reasons)
    )
    assert row_counter(validated_df, "line", "reason") == Counter(
        expected_reasons.items()
    )
    assert set(
        row_counter(validated_df.filter("reason IS NOT NULL"), "sensor", "t", "val")
    ) == {(None, None, None)}


def test_tokenize_words_extracts_ascii_after_unicode_lowercasing(spark):
    words_df = parsing.tokenize_words(
        create_lines_df(spark, ["Don't stop_me, CAFÉ 42 naïve 5K İt", None])
    )
    ordered_words = [row.word for row in words_df.orderBy("pos").collect()]
    assert ordered_words == [
        "don",
        "t",
        "stop_me",
        "caf",
        "42",
        "na",
        "ve",
        "5k",
        "i",
        "t",
    ]


@pytest.mark.parametrize("language", ["tr", "lt"])
def test_tokenize_words_is_independent_of_jvm_locale(spark, language):
    locale_class = getattr(spark._jvm, "com.ibm.icu.util.ULocale")
    line = "TITLE İs Ìt"
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class(language))
    try:
        word_counts = row_counter(
            parsing.tokenize_words(create_lines_df(spark, [line])), "word"
        )
    finally:
        locale_class.setDefault(original_locale)
    assert word_counts == Counter(zip(model.words(line)))


@batch_settings
@given(st.lists(CSV_LINES, min_size=100, max_size=100))
def test_parsers_match_reference_model(spark, lines):
    lines_df = create_lines_df(spark, lines)
    expected_readings = filter(
        None, (model.parse_reading(seq, line) for seq, line in enumerate(lines))
    )
    expected_pairs = [
        (seq, *model.parse_pair(line))
        for seq, line in enumerate(lines)
        if model.parse_pair(line)
    ]
    assert row_counter(parsing.parse_readings(lines_df)) == Counter(expected_readings)
    assert row_counter(parsing.parse_key_values(lines_df)) == Counter(expected_pairs)


@batch_settings
@given(st.lists(TEXTS, min_size=100, max_size=100))
def test_splitters_match_reference_model(spark, texts):
    def build_expected(split_fn, start_index):
        return Counter(
            (seq, *part)
            for seq, text in enumerate(texts)
            for part in enumerate(split_fn(text), start_index)
        )

    lines_df = create_lines_df(spark, texts)
    assert row_counter(parsing.split_tokens(lines_df)) == build_expected(
        model.tokens, 0
    )
    assert row_counter(parsing.tokenize_words(lines_df)) == build_expected(
        model.words, 0
    )
    assert row_counter(parsing.split_lines(lines_df, "line")) == build_expected(
        model.lines, 1
    )


def test_handles_long_runs_of_non_breaking_spaces(spark):
    padding = "\xa0" * 300_000
    readings_df = parsing.parse_readings(
        create_lines_df(spark, [f"a{padding}b,1{padding},2"])
    )
    assert row_counter(readings_df, "t", "val") == Counter([(1, 2)])
    tokens_df = parsing.split_tokens(create_lines_df(spark, [f"{padding} {padding}x"]))
    assert row_counter(tokens_df.select("pos", F.length("token"))) == Counter(
        [(0, 300_001)]
    )


def test_usable_readings_drops_nulls_and_out_of_range_timestamps(spark):
    max_seconds = 9 * 10**12
    rows = [(1, "", max_seconds, 1), (2, "a", -max_seconds, 1)]
    rows += [
        (3, None, 1, 1),
        (4, "a", None, 1),
        (5, "a", 1, None),
        (6, "a", -(2**63), 1),
    ]
    timestamped_df = parsing.assign_event_time(
        parsing.usable_readings(create_readings_df(spark, rows))
    )
    assert row_counter(
        timestamped_df.select("seq", F.unix_seconds("event_time"))
    ) == Counter([(1, max_seconds), (2, -max_seconds)])


def test_utf16_length_counts_surrogate_pair_as_two_code_units(spark):
    texts_df = create_df(spark, [("aé温",), ("🌀x",), ("",)], "text STRING")
    assert row_counter(texts_df.select("text", utf16_length("text"))) == Counter(
        [("aé温", 3), ("🌀x", 3), ("", 0)]
    )
