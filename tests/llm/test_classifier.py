"""Tests for the classifier's held-out accuracy and its solver's optimality. Low-quality texts are synthetic."""

import numpy as np
import pytest

from earshot.llm import classifier
from earshot.llm.frames import text_column
from earshot.llm.queries import quality_scores
from tests.llm.corpus import edge_case_rows, generate_text, table
from tests.support import connect_duckdb, scalar


def make_document_text(doc_id):
    text = generate_text(doc_id, 30 + doc_id % 100)
    return (
        text if doc_id % 4 else " ".join(f"{word.upper()}!!" for word in text.split())
    )


ROWS = [(doc_id, make_document_text(doc_id)) for doc_id in range(300)]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    docs = table(spark, ROWS + edge_case_rows())
    labels = [
        *LABELS,
        (None, 0),
        (201, None),
        (202, 7),
        (204, 1),
        (204, 0),
        (9001, 0),
        (9005, 1),
        (9007, 1),
        (777, 0),
    ]
    model = classifier.fit(docs, table(spark, labels, "doc_id label"))
    scores = docs.select("doc_id", model.score(text_column())).collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    filtered_docs = model.keep(docs, 0.3)
    assert filtered_docs.columns == docs.columns
    assert {row.doc_id for row in filtered_docs.collect()} & set(range(300)) == {
        n for n in range(300) if n % 4
    }


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    docs = table(spark, ROWS)
    labels = table(spark, LABELS, "doc_id label")
    sizes = []
    original_learn = classifier._learn
    monkeypatch.setattr(
        classifier,
        "_learn",
        lambda rows, *args: sizes.append([*map(len, rows)])
        or original_learn(rows, *args),
    )
    baseline, repartitioned = (
        classifier.fit(df, labels, max_rows=50)
        for df in (docs, docs.union(docs).repartition(5))
    )
    classifier.fit(docs, labels, max_indicators=5_000)
    assert (baseline.weights == repartitioned.weights).all() and len(sizes[0]) == 50
    assert 4_000 < sum(sizes[2]) <= 5_000


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = table(spark, ROWS[:9])
    model = classifier.fit(docs, table(spark, labels, "doc_id label"))
    assert [
        row[0] for row in docs.select(model.score(text_column())).collect()
    ] == pytest.approx([score] * 9)


def test_solver_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 3))
    signs = np.sign(points @ [1, -2, 0] + 0.5 + rng.normal(size=80))
    solution = np.append(
        *classifier.dual_coordinate_descent(
            [(np.arange(3), point) for point in points], signs, 3, 0.1, 0
        )
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + 0.1 * np.maximum(0, 1 - signs * (points @ weights[:3] + weights[3])).sum()
        )

    assert objective(solution) < 1.003 * min(
        objective(solution + noise) for noise in rng.normal(0, 0.05, (2_000, 4))
    )


def test_held_out_accuracy_on_sample_tables(spark, medium_dir):
    connection = connect_duckdb(medium_dir, scores=quality_scores(spark, medium_dir))
    accuracy_sql = "SELECT avg((predicted = quality)::INT) FROM scores JOIN labels USING (doc_id) WHERE held_out"
    assert scalar(connection, accuracy_sql) > 0.97
