"""Test source mixing against a Python reference that caps and redistributes the per-source targets."""

from collections import Counter, defaultdict

import pytest

from closebook.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from closebook.llm.queries import source_mix
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_native_plan,
    make_edge_case_rows,
    make_random_text,
    table,
    with_clashing_columns,
    words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_plan(plan_df, input_rows):
    plan_rows = plan_df.collect()
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (row[0], len(words(row[1]))) for row in input_rows
    )
    for row in plan_rows:
        source_sizes[row.source] += row.size
        rows_by_source[row.source].append(row)
    for source, target in reference_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5 and all(
            row.taken <= 3 * row.size for row in source_rows
        )
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert (
            max(epochs) - min(epochs) <= 1
            and sum(epoch % 1 > 0 for epoch in epochs) <= 1
        )
    assert_native_plan(plan_df)


def test_targets_are_redistributed_and_met_to_nearest_word_on_edge_cases(spark):
    sources = (
        ["hot"] * 150
        + ["Z"] * 20
        + ["a"] * 9
        + ["\uffff"] * 30
        + ["😀"] * 14
        + [None] * 11
    )
    rows = [
        (doc_id, make_random_text(doc_id, 100 + doc_id), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [*make_edge_case_rows(), (-20, "", "en", "silent")]
    docs_df = with_clashing_columns(table(spark, rows))
    assert_plan(plan_mix(docs_df, assign_cyclic_weights(docs_df, [1, 2, 3])), rows)


def test_shared_corpus_meets_source_targets(spark, corpus, corpus_duck):
    assert_plan(
        source_mix(spark, corpus),
        corpus_duck.sql("SELECT doc_id, text FROM documents").fetchall(),
    )


def test_mix_repeats_and_truncates_documents(spark):
    duplicate_row = (3, "x y", "en", None)
    rows = [
        (1, " a\tb\n\nc d ", "en", "small"),
        (2, "w " * 12, "en", "unlisted"),
        duplicate_row,
        duplicate_row,
        (None,) * 4,
    ]
    docs_df = with_clashing_columns(table(spark, rows))
    mixed_df = mix_documents(
        docs_df,
        table(
            spark,
            [("small", 5.0), ("small", 6.0), (None, 9.0), ("absent", 50.0)],
            WEIGHTS_SCHEMA,
        ),
    )
    assert Counter(row.text for row in mixed_df.collect()) == {
        " a\tb\n\nc d ": 2,
        " a\tb\n\nc": 1,
        "x y": 4,
        "x": 1,
    }
    assert_columns_preserved(mixed_df, docs_df)


def test_empty_input_returns_empty_mix(spark):
    empty_df = table(spark, [])
    assert mix_documents(empty_df, assign_cyclic_weights(empty_df, [1])).count() == 0
