"""Test quality signals against a Python reference, and the cutoffs' false rejection bound. Low-quality texts are synthetic."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from closebook.llm.binomial import binomial_p_value
from closebook.llm.quality import (
    calibrate_cutoffs,
    evaluate_quality,
    compute_text_signals,
)
from closebook.llm.queries import quality_verdicts
from tests.llm.corpus import (
    assert_native_plan,
    make_documents,
    make_edge_case_rows,
    make_random_text,
    table,
    with_clashing_columns,
    words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id long, label int"


def compute_reference_counts(doc_id, text, *_):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference_on_edge_cases(spark):
    texts = [
        make_random_text(i, i, ["a", "b", "A", "c|", "<d>\n", "\n \n"])
        for i in range(80)
    ] + ["x " * 50_000]
    docs_df = make_documents(spark, texts, make_edge_case_rows())
    signals_df = compute_text_signals(with_clashing_columns(docs_df), col("lang"))
    expected = Counter(compute_reference_counts(*row) for row in docs_df.collect())
    assert Counter(map(tuple, signals_df.select(*COUNT_COLUMNS).collect())) == expected
    assert_native_plan(signals_df)


def test_p_values_match_exact_binomial_tail(spark):
    cases = [
        (k, n)
        for n in (0, 1, 59, 64, 300, 4000)
        for k in (0, 1, 2, 10, 63, 64, 150, 199, 200)
        if k <= n
    ]
    p_values_df = table(spark, cases, "k long, n long").select(
        "*", binomial_p_value(col("k"), col("n"), 0.05)
    )
    for k, n, p_value in p_values_df.collect():
        exact_tail = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert p_value == pytest.approx(
            float(exact_tail) if 20 * k < n else 1, rel=1e-9, abs=0
        )


def test_false_rejection_rate_is_bounded_per_stratum_even_at_cost_of_accuracy(spark):
    rng = np.random.default_rng(0)
    is_good = rng.random(60_000) < 0.5
    signal_values = rng.normal(np.where(is_good, 0, 2))
    rows = [
        (i, i % 20, i // 20, False, signal_values[i], int(is_good[i]))
        for i in range(len(is_good))
    ]
    signals_df = table(
        spark,
        rows,
        "doc_id long, stratum int, text_hash long, base_failed boolean, x double, label int",
    )
    cutoff_rows = calibrate_cutoffs(
        signals_df.drop("label"), signals_df, {"x": col("x")}, 0.02, 0.05
    ).collect()
    false_rejection_rates = [
        math.erfc(row.cutoffs[0] / math.sqrt(2)) / 2 for row in cutoff_rows
    ]
    assert (
        len(cutoff_rows) == 20
        and max(false_rejection_rates) <= 0.02
        and np.median(false_rejection_rates) > 0.001
    )
    assert max(row.p_value for row in cutoff_rows) <= 0.05 / 20


def test_cutoffs_are_per_stratum_and_stratum_with_too_few_labels_rejects_nothing(spark):
    rows = []
    labels = [(None, 1), (0, None), (1, 1), (1, 0)]
    for lang, n_docs in (("en", 300), (None, 300), ("rare", 30)):
        for doc_id in range(len(rows), len(rows) + n_docs):
            text = make_random_text(doc_id, random.Random(doc_id).randint(60, 120))
            good_text, bad_text = (
                (text, text.upper())
                if lang
                else (text.upper(), f"{text.upper()} {'#' * 90}")
            )
            rows.append((doc_id, good_text if doc_id % 10 else bad_text, lang, "web"))
            labels.append((doc_id, int(doc_id % 10 > 0)))
    docs_df = with_clashing_columns(table(spark, rows + make_edge_case_rows()))
    results = evaluate_quality(
        docs_df, table(spark, labels, LABEL_SCHEMA), col("lang")
    ).collect()
    failed_rules_by_doc = {
        row.doc_id: row.failed_rules
        for row in results
        if not row.kept and (row.doc_id or 0) > 0
    }
    assert len(results) == docs_df.count() and sorted(failed_rules_by_doc) == list(
        range(10, 600, 10)
    )
    assert (
        failed_rules_by_doc[10] == ["capitals"]
        and "symbols" in failed_rules_by_doc[310]
    )


def test_shared_corpus_retains_high_quality_documents(spark, corpus, corpus_duck):
    result_df = quality_verdicts(spark, corpus)
    rows, labels = result_df.collect(), dict(
        corpus_duck.sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    expected = {
        compute_reference_counts(*row)
        for row in corpus_duck.sql("SELECT doc_id, text FROM documents").fetchall()
    }
    assert {tuple(row[name] for name in COUNT_COLUMNS) for row in rows} == expected
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 0
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert_native_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            make_documents(spark, []), table(spark, [], LABEL_SCHEMA), col("lang")
        ).count()
        == 0
    )
