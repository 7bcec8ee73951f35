"""Toxicity scoring tests. The offensive terms are synthetic nonsense words."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import row_counter
from tests.frames import create_df
from tests.llm.corpora import documents, generate_text
from tidemark.llm.jobs import load_corpus_table, load_documents, toxicity_scores
from tidemark.llm.ordinal import exceedance_probabilities, fit_ordinal
from tidemark.llm.toxicity import drop_toxic, score_toxicity, train_severity_model

TERM_BY_GRADE = {0: "", 1: "grumbix", 3: "snarfwit", 4: "blorgface"}


def graded(start_id, count):
    grades = [(0, 0, 0, 0, 0, 1, 3, 4)[n % 8] for n in range(count)]
    return [
        (
            n,
            f"{generate_text(n, 20)} {TERM_BY_GRADE[grade]}, {generate_text(-n, 9)}",
            grade,
        )
        for n, grade in enumerate(grades, start_id)
    ]


def labels(spark, rows):
    return create_df(spark, rows, "doc_id BIGINT, grade INT")


@pytest.fixture(scope="module")
def model(spark):
    rows = graded(0, 800)
    edge_case_labels = [(None, 4), (1, None), (10**9, 1), (7, 0)]
    docs = documents(spark, [*rows, *[rows[0]] * 300, (None, None), (-1, None)])
    return train_severity_model(
        docs,
        labels(
            spark, [(n, grade) for n, _, grade in rows] + edge_case_labels + [(-1, 0)]
        ),
    )


def test_fit_ordinal_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0, 0.7, 1.5, 3])
    thresholds = np.array([0.5, 2, 4])
    features = rng.random((30_000, 4)) < 0.4
    grades = (
        exceedance_probabilities(features @ weights, thresholds)
        > rng.random((30_000, 1))
    ).sum(axis=1)
    fitted_params = fit_ordinal(*np.nonzero(features), grades, np.zeros(4), penalty=0.1)
    assert np.concatenate(fitted_params) == pytest.approx(
        np.append(weights, thresholds), abs=0.1
    )


def test_predicts_grade_and_severity_for_held_out_texts(spark, model):
    assert (
        model.grades.tolist() == [0, 1, 3, 4] and (np.diff(model.thresholds) > 0).all()
    )
    for row in score_toxicity(
        documents(spark, graded(5000, 200), "truth INT"), model
    ).collect():
        assert (row.grade, row.toxic, row.severity) == (
            row.truth,
            row.truth > 0,
            pytest.approx(row.truth, abs=0.3),
        )


def test_infers_severity_from_toxic_vocabulary_for_binary_labels(spark):
    toxic_terms = [word for word in TERM_BY_GRADE.values() if word]
    rows = [
        (
            n,
            " ".join(
                [
                    generate_text(n, 20),
                    *random.Random(n).sample(toxic_terms, max(n % 8 - 4, 0)),
                ]
            ),
        )
        for n in range(800)
    ]
    docs = documents(spark, rows)
    labels_df = labels(spark, [(n, int(n % 8 > 4)) for n in range(800)])
    scores_df = score_toxicity(
        docs, train_severity_model(docs, labels_df, flag_levels=3)
    )
    means_df = (
        scores_df.selectExpr("greatest(doc_id % 8 - 4, 0) AS n", "severity")
        .groupBy("n")
        .avg("severity")
    )
    assert dict(means_df.collect()) == pytest.approx({0: 0, 1: 1, 2: 2, 3: 3}, abs=0.2)


def test_edge_case_rows(spark, model):
    clean = [
        (None, "kalo"),
        (1, None),
        (2, ""),
        (3, generate_text(1, 200_000)),
        (4, "mi"),
        (4, "mi"),
    ]
    toxic = [
        (None, "SNARFWIT!!"),
        (4, "grumbix"),
        (5, generate_text(1, 200_000) + " grumbix"),
        (6, "blorgfaces"),
    ]
    docs = documents(spark, clean + toxic)
    assert row_counter(
        score_toxicity(docs, model).filter("toxic"), "doc_id", "text"
    ) == Counter(toxic)
    assert row_counter(drop_toxic(docs, model)) == row_counter(documents(spark, clean))
    assert score_toxicity(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize("given", [[], [(1, 1)], [(1, 1), (2, 0)]])
def test_uninformative_labels_drop_no_documents(spark, given):
    docs = documents(spark, [(1, "grumbix"), (2, None)])
    assert (
        drop_toxic(docs, train_severity_model(docs, labels(spark, given))).count() == 2
    )


def test_held_out_accuracy_on_labelled_documents(spark, data_dir):
    large_data_dir = data_dir.replace("sf0.001", "sf0.1")
    docs = load_documents(spark, large_data_dir)
    labels_df = load_corpus_table(spark, large_data_dir, "labels")
    fitted_model = train_severity_model(
        docs, labels_df.filter("doc_id % 4 != 0"), grade_col="toxic", flag_levels=3
    )
    held_out_df = docs.join(
        labels_df.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    confusion_matrix = row_counter(
        score_toxicity(held_out_df, fitted_model), "truth", "toxic"
    )
    assert (
        confusion_matrix[True, True]
        >= 0.9 * (confusion_matrix[True, True] + confusion_matrix[True, False])
        > 0
    )
    assert confusion_matrix[False, True] < 0.01 * confusion_matrix[False, False]


def test_job_scores_every_document(spark, data_dir):
    scores_df = toxicity_scores(spark, data_dir)
    assert row_counter(
        scores_df.filter("severity BETWEEN 0 AND 3"), "doc_id"
    ) == row_counter(load_documents(spark, data_dir), "doc_id")
