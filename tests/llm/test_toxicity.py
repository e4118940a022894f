"""Tests for the toxicity classifier, evaluated on held-out data. The insults are synthetic nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from closebook.llm.boosting import CalibratedTrees, fit_isotonic
from closebook.llm.queries import toxicity_scores
from closebook.llm.toxicity import drop_toxic, train_toxicity_model
from closebook.llm.toxicity_features import FEATURE_NAMES, Reading
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents,
    make_edge_case_rows,
    make_random_text,
    table,
    with_clashing_columns,
)

INSULTS = ["zorbhead", "grumpix", "flibwit"]
LABEL_SCHEMA = "doc_id long, label int"


def insulting(seed):
    rng = random.Random(seed)
    words = make_random_text(seed, rng.randint(20, 400)).split()
    for _ in range(rng.randint(2, 4)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def clean(seed):
    return make_random_text(seed, random.Random(seed).randint(20, 400))


@pytest.fixture(scope="module")
def model(spark):
    texts = [clean(i) if i % 4 else insulting(i) for i in range(400)]
    texts += [f"{insulting(0)} harmless signature {i}" for i in range(100)]
    labels = [(doc_id, int(doc_id % 4 == 0 or doc_id >= 400)) for doc_id in range(500)]
    labels += [
        (0, 1),
        (4, 0),
        (5, None),
        (None, 1),
        (9999, 1),
        (-1, 0),
        (-4, 0),
        (-7, 0),
    ]
    return train_toxicity_model(
        with_clashing_columns(make_documents(spark, texts, make_edge_case_rows())),
        table(spark, labels, LABEL_SCHEMA),
    )


def score_texts(spark, model, texts):
    scored_df = make_documents(spark, texts).select("doc_id", model.score(col("text")))
    return [score for _, score in sorted(scored_df.collect())]


def test_classifies_unseen_texts_correctly(spark, model):
    scores = score_texts(
        spark,
        model,
        [
            make_text(seed)
            for make_text in (clean, insulting)
            for seed in range(1000, 1050)
        ],
    )
    assert 0 <= max(scores[:50]) < 0.5 <= min(scores[50:]) <= 1


def test_detects_obfuscated_insults_and_insults_at_end_of_long_text(spark, model):
    texts = [
        f"{clean(2000)} Z0RBH3AD!! gr.u.m.p.i.x fliiiibwit",
        f"{make_random_text(1, 100_000)} {' '.join(INSULTS)}",
    ]
    assert min(score_texts(spark, model, texts)) >= 0.5


def test_near_duplicate_toxic_texts_do_not_inflate_benign_term_weights(model):
    toxic_terms = {
        term
        for term, weight in zip(model.terms.to_pylist(), model.weights, strict=True)
        if weight > 0.65
    }
    assert set(INSULTS) <= toxic_terms and "harmless" not in toxic_terms


def test_filter_preserves_edge_case_rows(spark, model):
    docs_df = with_clashing_columns(
        make_documents(spark, [insulting(3000)], make_edge_case_rows())
    )
    filtered_df = drop_toxic(docs_df, model)
    assert [tuple(row)[:4] for row in filtered_df.collect()] == make_edge_case_rows()
    assert_columns_preserved(filtered_df, docs_df)


def test_empty_training_set_yields_zero_scores(spark):
    empty_df = make_documents(spark, [])
    model = train_toxicity_model(empty_df, table(spark, [], LABEL_SCHEMA))
    assert score_texts(spark, model, [insulting(1), None]) == [0.0, 0.0]
    assert drop_toxic(empty_df, model).count() == 0


def test_features_are_computed_per_text():
    texts = pa.array(["YOU utter z0rb!!", None, "zorbing a b c d e you", "you"])
    features = Reading.of(texts).features(pa.array(["zorb*"]), np.array([0.7]))
    first, empty, distant, _ = (
        dict(zip(FEATURE_NAMES, row, strict=True)) for row in features
    )
    assert (first["top_weight"], first["hits_likely"], first["hits_certain"]) == (
        0.7,
        1,
        0,
    )
    assert (first["second_person_proximity"], distant["second_person_proximity"]) == (
        0.7,
        0,
    )
    assert [
        first[f"{style}_rate"] for style in ("capitals", "punctuation", "obfuscation")
    ] == [1 / 3] * 3
    assert (
        distant["densest_passage"],
        distant["density_weak"],
        any(empty.values()),
    ) == (0.7, 1 / 7, False)


def test_isotonic_regression_pools_violators_and_ties():
    breakpoints = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert np.interp([0, 1, 2, 3, 4, 5, 6], *breakpoints).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        1,
        1,
    ]


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    labels = (
        rng.random(6000)
        < np.where((features[:, 0] > 0.5) & (features[:, 1] < 0.5), 0.8, 0.1)
    ).astype(int)
    trees = CalibratedTrees.fit(
        features, labels, np.arange(6000) % 4, trees=20, depth=2, rate=0.3
    )
    test_features = np.array([[0.8, 0.2, 0.5], [0.8, 0.8, 0.5], [0.2, 0.2, 0.5]])
    assert trees.predict(test_features) == pytest.approx([0.8, 0.1, 0.1], abs=0.05)


def test_held_out_accuracy_on_shared_corpus(spark, corpus, corpus_duck):
    labels = dict(corpus_duck.sql("SELECT doc_id, toxic FROM labels").fetchall())
    scored_rows = toxicity_scores(spark, corpus).collect()
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert [(len(scored_rows),)] == corpus_duck.sql(
        "SELECT count(*) FROM documents"
    ).fetchall()
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0)) and outcomes.count(
        (0, 1)
    ) <= 0.03 * len(outcomes)
