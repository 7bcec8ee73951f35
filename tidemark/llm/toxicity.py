"""Toxicity scoring using ordinal regression on word and word-stem features.

Each term is a binary feature indicating that a word or stem occurs, or that it occurs more than once.
Weights are non-negative, so surrounding non-toxic text cannot lower the score of a toxic passage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.arguments import require_at_least
from tidemark.llm.batches import (
    Batches,
    list_array,
    map_batches,
    slice_batches,
    make_text_udf,
    coalesce_text,
)
from tidemark.llm.characters import (
    DIGIT,
    IDEOGRAPH,
    LETTER,
    CodePointBatch,
    SpanHasher,
    find_runs,
)
from tidemark.llm.ordinal import exceedance_probabilities, fit_ordinal
from tidemark.llm.staging import stage_and_measure

_STEM_LENGTHS = range(3, 9)
# The lowest bit of a term hash distinguishes "occurs more than once" from "occurs at least once".
_REPEATED = 1
# Feature selection: a term's document frequency must be this many times as high in toxic texts, at p < 0.001.
_MIN_LIFT = 3.0
_MIN_G_STATISTIC = 10.8
# Above this lift, a term keeps some weight even if other terms explain every example that contains it.
_TRUSTED_LIFT = 20.0


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model: term hashes and weights, ascending grades, and the thresholds between adjacent grades."""

    terms: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    @cached_property
    def _vocabulary(self) -> _Vocabulary:
        return _Vocabulary(self.terms)

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        text_indices, features = self._vocabulary.features(texts)
        exceedance_probs = exceedance_probabilities(
            np.bincount(text_indices, self.weights[features], len(texts)),
            self.thresholds,
        )
        columns = {
            "severity": self.grades[0] + exceedance_probs @ np.diff(self.grades),
            "grade": self.grades[(exceedance_probs > 0.5).sum(axis=1)],
            "p_toxic": exceedance_probs[:, :1].sum(axis=1),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    grade_col: str = "grade",
    flag_levels: int = 1,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    penalty: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SeverityModel:
    """Train a model on documents with integer grades in `labels`. The lowest grade means non-toxic.

    At most `max_examples` labels are sampled by id hash, which bounds the data that is broadcast
    and collected. Spark counts the terms and selects the `max_terms` most predictive.

    Binary labels flag a text as toxic but carry no severity. In that case, the flagged texts are
    split into `flag_levels` quantile grades by how much distinct toxic vocabulary they contain.

    Labels with a null id or grade, or with no matching document, are ignored. Labels and texts are
    deduplicated, keeping the highest grade. With fewer than two grades, no text is scored as toxic.
    """
    require_at_least("max_examples", max_examples, 1)
    require_at_least("flag_levels", flag_levels, 1)
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(grade_col).cast("long").alias("grade")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("id"))
        .limit(max_examples)
    )
    texts = docs.select(
        F.col(id_col).alias("id"), coalesce_text(text_col).alias("text")
    )
    examples, stats = stage_and_measure(
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(F.max("grade").alias("grade")),
        grades="collect_list(grade)",
    )
    grades, counts = np.unique(
        np.array(stats["grades"] or [0], np.int64), return_counts=True
    )
    if len(grades) < 2:
        return SeverityModel(np.empty(0, np.int64), np.empty(0), grades, np.empty(0))

    top_terms = (
        _select_predictive_terms(
            examples, int(grades[0]), int(counts[0]), int(counts[1:].sum())
        )
        .limit(max_terms)
        .toArrow()
    )
    terms = top_terms["term"].to_numpy()
    prior = top_terms["prior"].to_numpy()
    vocabulary = _Vocabulary(terms)

    def extract_features(column: pa.Array) -> pa.Array:
        text_indices, features = vocabulary.features(column.to_pylist())
        return list_array(
            np.searchsorted(text_indices, np.arange(len(column) + 1)), features
        )

    features_col = make_text_udf(docs.sparkSession, extract_features, "ARRAY<BIGINT>")(
        "text"
    )
    table = examples.select(
        F.xxhash64("text").alias("order"), "grade", features_col.alias("features")
    ).toArrow()
    batch = table.sort_by("order").combine_chunks().to_batches()[0]
    text_indices = batch["features"].value_parent_indices().to_numpy()
    features = batch["features"].flatten().to_numpy()
    targets = batch["grade"].to_numpy()
    if len(grades) == 2:
        targets = _flags_to_grades(
            targets,
            np.bincount(text_indices, prior[features], len(targets)),
            flag_levels,
        )
    grades, ranks = np.unique(targets, return_inverse=True)
    weights, thresholds = fit_ordinal(text_indices, features, ranks, prior, penalty)
    return SeverityModel(terms[weights > 0], weights[weights > 0], grades, thresholds)


def score_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    *,
    cutoff: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add the expected `severity`, median `grade`, `p_toxic` and `toxic` columns without a shuffle.

    `p_toxic` is the probability of any grade above the lowest, and `toxic` is true when it is
    strictly greater than `cutoff`. Null and empty texts have no terms and get the lowest score.
    Texts are never truncated, and rows are scored independently, including duplicates. Existing
    columns are preserved unless they use one of these four names. Empty input gives empty output.
    """
    prediction = _build_prediction_column(docs.sparkSession, model, text_col)
    scores = {name: prediction[name] for name in ("severity", "grade", "p_toxic")}
    return docs.withColumns({**scores, "toxic": prediction["p_toxic"] > cutoff})


def drop_toxic(
    docs: DataFrame,
    model: SeverityModel,
    *,
    cutoff: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would flag as toxic, leaving the columns unchanged."""
    return docs.where(
        _build_prediction_column(docs.sparkSession, model, text_col)["p_toxic"]
        <= cutoff
    )


def _flags_to_grades(
    flags: np.ndarray, scores: np.ndarray, n_levels: int
) -> np.ndarray:
    is_flagged = flags > flags.min()
    return flags + is_flagged * np.searchsorted(
        np.quantile(scores[is_flagged], np.arange(1, n_levels) / n_levels), scores
    )


def _build_prediction_column(
    spark: SparkSession, model: SeverityModel, text_col: str
) -> Column:
    return_type = "STRUCT<severity: DOUBLE, grade: BIGINT, p_toxic: DOUBLE>"
    return make_text_udf(
        spark, lambda column: model.predict(column.to_pylist()), return_type
    )(coalesce_text(text_col))


def _extract_term_occurrences(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every occurrence of a case-folded word or stem."""
    characters = CodePointBatch(texts)
    classes = characters.classes()
    starts, ends = find_runs(
        (classes & (LETTER | DIGIT | IDEOGRAPH)) != 0, alone=classes == IDEOGRAPH
    )
    hasher = SpanHasher(characters.folded())
    word_text_indices = characters.owners(starts)
    text_indices = [word_text_indices]
    terms = [hasher(starts, ends)]
    for length in _STEM_LENGTHS:
        longer_words = np.flatnonzero(ends - starts > length)
        text_indices.append(word_text_indices[longer_words])
        terms.append(~hasher(starts[longer_words], starts[longer_words] + length))
    return (
        np.concatenate(text_indices),
        np.concatenate(terms).view(np.int64) & ~_REPEATED,
    )


def _terms(
    text_indices: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term) pairs, adding a `_REPEATED` term for repeats within a text."""
    term_ids, unique_terms = pd.factorize(occurrences)
    pairs, counts = np.unique(text_indices << 32 | term_ids, return_counts=True)
    text_indices = pairs >> 32
    terms = unique_terms[pairs & 0xFFFFFFFF]
    return np.append(text_indices, text_indices[counts > 1]), np.append(
        terms, terms[counts > 1] | _REPEATED
    )


class _Vocabulary:
    def __init__(self, terms: np.ndarray) -> None:
        self._terms = pd.Index(terms)
        self._words = pd.Index(np.unique(terms & ~_REPEATED))

    def features(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (text index, term id) pairs for all in-vocabulary terms."""
        text_indices, occurrences = _extract_term_occurrences(texts)
        in_vocabulary = self._words.get_indexer(occurrences) >= 0
        text_indices, terms = _terms(
            text_indices[in_vocabulary], occurrences[in_vocabulary]
        )
        term_ids = self._terms.get_indexer(terms)
        pairs = np.sort((text_indices << 32 | term_ids)[term_ids >= 0])
        return pairs >> 32, pairs & 0xFFFFFFFF


def _select_predictive_terms(
    examples: DataFrame, min_grade: int, n_nontoxic: int, n_toxic: int
) -> DataFrame:
    """Select the terms associated with toxic texts, ordered by descending G-statistic."""

    def count_terms(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", 1 << 21):
            text_indices, terms = _terms(
                *_extract_term_occurrences(batch["text"].to_pylist())
            )
            term_ids, unique_terms = pd.factorize(terms)
            is_toxic = batch["grade"].to_numpy()[text_indices] > min_grade
            counts = np.bincount(
                2 * term_ids + is_toxic, minlength=2 * len(unique_terms)
            )
            yield pa.record_batch(
                {"term": unique_terms, "harmless": counts[0::2], "graded": counts[1::2]}
            )

    toxic_freq = F.col("graded")
    nontoxic_freq = F.col("harmless")
    n_examples = n_nontoxic + n_toxic
    lift = (toxic_freq / n_toxic) / ((nontoxic_freq + 1) / n_nontoxic)

    def g_contribution(observed: Column, n_texts: int) -> Column:
        return (
            2
            * observed
            * F.log(
                F.greatest(observed, F.lit(1))
                / (toxic_freq + nontoxic_freq)
                * (n_examples / n_texts)
            )
        )

    return (
        map_batches(
            examples, count_terms, "term BIGINT, harmless BIGINT, graded BIGINT"
        )
        .groupBy("term")
        .agg(F.sum(nontoxic_freq).alias("harmless"), F.sum(toxic_freq).alias("graded"))
        .withColumn(
            "g",
            g_contribution(toxic_freq, n_toxic)
            + g_contribution(nontoxic_freq, n_nontoxic),
        )
        .where((lift >= _MIN_LIFT) & (F.col("g") >= _MIN_G_STATISTIC))
        .orderBy(F.desc("g"), "term")
        .select(
            "term", F.greatest(F.log(lift / _TRUSTED_LIFT), F.lit(0.0)).alias("prior")
        )
    )
