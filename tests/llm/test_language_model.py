"""Test the sharded n-gram model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from closebook.llm.language_model import WEIGHT_QUANTIZATION_STEP, NgramModel
from closebook.llm.ngram_training import train_ngram_model
from closebook.llm.queries import language_model_scores
from closebook.llm.record_exchange import BLOCK_SCHEMA, Exchange, decode_records
from closebook.session import add_package_to_worker_path
from tests.llm.corpus import (
    COMMON_WORDS,
    make_documents,
    lower,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
    words,
)


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.steps(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][word] += 1
        self.totals = {
            context: next_word_counts.total()
            for context, next_word_counts in self.after.items()
        }

    def steps(self, text):
        tokens = ["< s>", *words(lower(text)), "< /s>"]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, word):
        next_word_counts = self.after.get(context, Counter())
        total = self.totals.get(context, 0)
        if not context:
            return (next_word_counts[word] + 0.5) / (
                total + 0.5 * (len(next_word_counts) + 1)
            )
        backoff_prob = self.probability(context[1:], word)
        return (
            (max(next_word_counts[word] - 1, 0) + len(next_word_counts) * backoff_prob)
            / total
            if total
            else backoff_prob
        )

    def sums(self, text):
        ngrams = self.steps(text)
        n_known = sum(self.after[()][word] > 0 for _, word in ngrams)
        base_score = sum(math.log10(self.probability((), word)) for _, word in ngrams)
        return np.array(
            [
                len(ngrams),
                n_known,
                base_score,
                sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
            ]
        )


def assert_scores(scored_rows, reference, input_rows):
    expected = defaultdict(int)
    for doc_id, text, *_ in input_rows:
        expected[doc_id] += reference.sums(text)
    assert Counter(row.doc_id for row in scored_rows) == Counter(list(expected))
    for row in scored_rows:
        n_tokens, n_known, base_score, score = expected[row.doc_id]
        assert (row.n_tokens, row.n_known, row.base_score) == (
            n_tokens,
            n_known,
            pytest.approx(base_score, rel=1e-9),
        )
        assert row.score == pytest.approx(
            score, abs=n_tokens * reference.order * WEIGHT_QUANTIZATION_STEP / 2
        )


def test_reference_smoothed_probabilities_sum_to_one():
    reference = ReferenceModel(
        [make_random_text(seed, 30, "abcd") for seed in range(5)], 3
    )
    for context in [*reference.after, ("never", "seen")]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.after[()], "unknown"]
        ) == pytest.approx(1)


def test_scores_match_reference_with_many_shards_hot_words_hashed_words_and_edge_cases(
    spark, tmp_path
):
    skewed_vocabulary = ["the"] * 30 + ["Of"] * 20 + ["of the"] * 10 + COMMON_WORDS[:40]
    short_edge_cases = [
        row for row in make_edge_case_rows() if len(row[1] or "") < 1000
    ]
    train_df = make_documents(
        spark,
        [make_random_text(i % 50, 60, skewed_vocabulary) for i in range(60)],
        short_edge_cases,
    )
    train_ngram_model(
        with_clashing_columns(train_df),
        str(tmp_path),
        order=4,
        tokens_per_shard=700,
        max_common_words=10,
    )
    model = NgramModel.load(str(tmp_path))
    assert (
        model.layout.shards > 4
        and 2 < model.layout.hot_words <= len(model.layout.common_words) <= 12
    )
    eval_df = make_documents(
        spark,
        [make_random_text(seed, 60, skewed_vocabulary) for seed in range(40, 70)],
        make_edge_case_rows(),
    )
    reference = ReferenceModel([row.text for row in train_df.collect()], 4)
    assert_scores(
        model.score(with_clashing_columns(eval_df), docs_per_place=10).collect(),
        reference,
        eval_df.collect(),
    )


def test_shared_corpus_is_scored_without_training_on_held_out_documents(
    spark, corpus, corpus_duck
):
    rows = corpus_duck.sql("SELECT doc_id, text FROM documents").fetchall()
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    scored_rows = language_model_scores(spark, corpus).collect()
    assert_scores(scored_rows, reference, rows)
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scored_rows} == {reference.totals[()]}
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    model = train_ngram_model(make_documents(spark, []), order=2)
    (row,) = model.score(make_documents(spark, ["two words"])).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
    assert model.score(make_documents(spark, [])).count() == 0


def test_exchange_routes_records_to_their_destination_over_multiple_hops(spark):
    add_package_to_worker_path(spark)
    exchange = Exchange(1, 20, lambda records: records[0], fan_out=3)

    def send_batches(batches):
        return (exchange.send(batch["id"].to_numpy()[None]) for batch in batches)

    blocks_df = spark.range(0, 500, 1, 2).mapInArrow(send_batches, BLOCK_SCHEMA)
    delivered = [
        (value, row.place)
        for row in exchange.deliver(blocks_df).collect()
        for value in decode_records(row.block, 1)[0]
    ]
    assert sorted(delivered) == [(value, value % 20) for value in range(500)]
    assert blocks_df.count() == 2 * 3
