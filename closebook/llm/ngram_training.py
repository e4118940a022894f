"""Train an n-gram model on a full corpus and write one trie file per shard.

Smoothing is interpolated absolute discounting with a discount of one, backing off to add-half unigram estimates:

    P(w | h) = max(c(hw) - 1, 0) / c(h) + backoff(h) * P(w | h without its first word)
    backoff(h) = (number of distinct words after h) / c(h)

A singleton n-gram therefore contributes to its context's backoff but needs no entry of its own. Each entry stores one
weight: the log ratio of its probability to the backoff estimate, plus the log backoff charged to the next word
(Heafield, Koehn and Lavie, 2012). The log probability of a text is then a simple sum over its n-grams, so shards can
be queried independently.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    log10,
    log2,
    rint,
    when,
)

from closebook.llm.batches import Words, iter_text_chunks
from closebook.llm.language_model import WEIGHT_QUANTIZATION_STEP, NgramModel
from closebook.llm.ngram_layout import (
    END,
    END_MARK,
    START,
    START_MARK,
    NgramLayout,
    sort_by_prefix,
    hash_words,
)
from closebook.llm.ngram_trie import NO_WORD_ID, Trie, save_trie
from closebook.llm.record_exchange import (
    BLOCK_SCHEMA,
    BUNDLE_RECORDS,
    Exchange,
    encode_records,
    sum_by_key,
)
from closebook.session import (
    add_package_to_worker_path,
    session_settings,
    get_shuffle_partitions,
)
from closebook.workspace import new_folder_path, staged_for_now

_MARKER_HASHES = hash_words(pa.array([START_MARK, END_MARK])).tolist()
_TRAINING_SETTINGS = {
    # Each step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join, which avoids the sort, when every partition is under this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The staging tables hold mostly high-cardinality numbers, so dictionary encoding is wasted work.
    "parquet.enable.dictionary": "false",
}


def train_ngram_model(
    docs: DataFrame,
    folder: str | None = None,
    *,
    order: int = 3,
    tokens_per_shard: int = 800_000,
    max_common_words: int = 1 << 18,
) -> NgramModel:
    """Count all n-grams in ``text`` and write the model to a new ``folder`` (a scratch folder by default).

    A token is either a word with ASCII letters lowercased or the end-of-text marker, so an empty text has one token.
    Duplicate rows are all counted and ids are ignored. An empty input produces an empty vocabulary.
    ``tokens_per_shard`` bounds task memory and ``max_common_words`` bounds the data sent to every task; neither
    affects scores.
    """
    if order < 2:
        raise ValueError("The order must be at least 2.")
    spark = docs.sparkSession
    texts = docs.select("text")
    add_package_to_worker_path(spark)
    with session_settings(spark, _TRAINING_SETTINGS), ExitStack() as stack:
        partial_counts = texts.mapInArrow(_count_words, "word long, count long")
        with staged_for_now(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
        ) as vocabulary:
            folder = folder or new_folder_path(spark, "ngram-model")
            model = _plan_model(
                vocabulary, folder, order, tokens_per_shard, max_common_words
            )
        counts = stack.enter_context(
            staged_for_now(_count_ngrams(texts, model.layout), "ngram-counts")
        )
        levels = []
        for length in range(1, order + 1):
            ngrams = _merge_shard_counts(counts, length, model.layout)
            level = (
                _interpolate_level(ngrams, levels[-1], length, model.layout)
                if levels
                else _build_unigram_level(ngrams, model)
            )
            levels.append(
                stack.enter_context(staged_for_now(level, "ngram-level"))
                if length < order
                else level
            )
        _write_tries(levels, model)
    model.save()
    return model


def _plan_model(
    vocabulary: DataFrame,
    folder: str,
    order: int,
    tokens_per_shard: int,
    max_common: int,
) -> NgramModel:
    """Size the model from a word-count histogram, which also caps the common words collected to the driver."""
    count_bin = floor(4 * log2("count"))
    start_hash = _MARKER_HASHES[0]
    histogram = (
        vocabulary.where(col("word") != start_hash)
        .groupBy(count_bin)
        .agg(count("*"), F.sum("count"))
        .collect()
    )
    vocab_size = 0
    num_tokens = 0
    min_common_bin = math.inf
    for bin_id, bin_words, bin_tokens in sorted(histogram, reverse=True):
        vocab_size = vocab_size + bin_words
        num_tokens = num_tokens + bin_tokens
        min_common_bin = bin_id if vocab_size <= max_common else min_common_bin
    common_words = vocabulary.where(
        (count_bin >= min_common_bin) & ~col("word").isin(_MARKER_HASHES)
    ).toArrow()
    common_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    max_hot_id = END + int(
        (common_words["count"].to_numpy() > tokens_per_shard / 4).sum()
    )
    word_hashes = np.concatenate([_MARKER_HASHES, common_words["word"].to_numpy()])
    layout = NgramLayout(
        order, max(1, math.ceil(num_tokens / tokens_per_shard)), max_hot_id, word_hashes
    )
    return NgramModel(folder, layout, num_tokens, vocab_size)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        hashes, counts = np.unique(
            hash_words(Words.of(pc.ascii_lower(chunk["text"])).values),
            return_counts=True,
        )
        yield pa.record_batch({"word": hashes, "count": counts})
        yield pa.record_batch({"word": _MARKER_HASHES, "count": [len(chunk)] * 2})


def _word_column_names(length: int) -> list[str]:
    return [f"word_{position}" for position in range(length)]


def _all_words_hot(word_cols: list[str], layout: NgramLayout) -> Column:
    return greatest(*word_cols, lit(NO_WORD_ID)) <= layout.hot_words


def _count_ngrams(texts: DataFrame, layout: NgramLayout) -> DataFrame:
    """Return per-shard counts for unigrams, repeated n-grams, and the hot n-grams that the shard extends."""
    exchange = Exchange(layout.order + 2, layout.shards, layout.shard_of)
    col_names = [
        *_word_column_names(layout.order),
        "length",
        "count",
        "followers",
        "context_count",
        "context_followers",
    ]

    def send_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield exchange.send(
                layout.windows(chunk["text"], np.zeros(len(chunk), np.int64))
            )

    def aggregate_shard(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = np.empty((exchange.width, 0), np.int64)
        compaction_threshold = 4 * BUNDLE_RECORDS
        for _, bundle in exchange.bundles(blocks):
            records = np.hstack([records, bundle])
            if records.shape[1] > compaction_threshold:
                records = sum_by_key(records, layout.order)
                compaction_threshold = max(compaction_threshold, 2 * records.shape[1])
        records = sort_by_prefix(records, layout.order)
        for columns in _count_shard(records, layout):
            yield pa.record_batch(
                [column.astype(np.int64) for column in columns], col_names
            )

    blocks = exchange.deliver(texts.mapInArrow(send_windows, BLOCK_SCHEMA))
    return blocks.groupBy("place").applyInArrow(
        aggregate_shard, ", ".join(f"{name} long" for name in col_names)
    )


def _count_shard(
    records: np.ndarray, layout: NgramLayout
) -> Iterator[list[np.ndarray]]:
    """Yield the output columns of one shard for each n-gram length.

    The columns are the word ids, the length, and the count and number of distinct followers of both the n-gram and
    its context. ``records`` must be sorted with ``sort_by_prefix``.
    """
    num_records = records.shape[1]
    prefix_ids = [np.zeros(num_records, np.int32)]
    is_new_prefix = np.zeros(num_records, bool)
    for word_ids in records[: layout.order]:
        is_new_prefix[1:] |= word_ids[1:] != word_ids[:-1]
        prefix_ids.append(np.cumsum(is_new_prefix, dtype=np.int32))
    is_owned = layout.own(records)
    is_hot = layout.hot_so_far(records)
    followers = np.zeros(num_records)
    for depth in reversed(range(layout.order)):
        counts = np.bincount(prefix_ids[depth + 1], records[-1] * is_owned[depth])
        representatives = np.empty(len(counts), np.int32)
        representatives[prefix_ids[depth + 1]] = np.arange(num_records)
        contexts = prefix_ids[depth][representatives]
        context_counts = np.bincount(contexts, counts)
        context_followers = np.bincount(contexts, counts > 0)
        selected = np.flatnonzero(
            (counts > min(depth, 1))
            | (is_hot[depth] & (records[depth] != NO_WORD_ID))[representatives]
        )
        word_ids = records[: layout.order].take(representatives[selected], axis=1)
        word_ids[depth + 1 :] = NO_WORD_ID
        ngram_stats = [
            np.full(len(selected), depth + 1),
            counts[selected],
            followers[selected],
        ]
        yield [
            *word_ids,
            *ngram_stats,
            context_counts[contexts[selected]],
            context_followers[contexts[selected]],
        ]
        followers = context_followers


def _merge_shard_counts(
    counts: DataFrame, length: int, layout: NgramLayout
) -> DataFrame:
    """Return the n-grams of one length. Only those made entirely of hot words span shards and need aggregating."""
    word_cols = _word_column_names(length)
    ngrams = counts.where(col("length") == length)
    hot_ngrams = ngrams.where(_all_words_hot(word_cols, layout)).groupBy(*word_cols)
    hot_ngrams = hot_ngrams.agg(
        F.sum("count").alias("count"), F.sum("followers").alias("followers")
    )
    return ngrams.where(~_all_words_hot(word_cols, layout)).unionByName(
        hot_ngrams.where(col("count") > min(length - 1, 1)), True
    )


def _build_unigram_level(unigrams: DataFrame, model: NgramModel) -> DataFrame:
    """Build the unigram level. ``gain`` is relative to an unknown word; the start marker is never predicted."""
    gain = when(col("word_0") == START, 1.0).otherwise(2.0 * col("count") + 1)
    probability = gain * model.unknown_probability
    return unigrams.select(
        "word_0",
        "count",
        "followers",
        probability.alias("probability"),
        gain.alias("gain"),
    )


def _interpolate_level(
    ngrams: DataFrame, lower_order: DataFrame, length: int, layout: NgramLayout
) -> DataFrame:
    """Compute each n-gram's ``probability`` and ``gain``, the ratio of that probability to the backoff estimate."""
    word_cols = _word_column_names(length)
    repeated = lower_order.where(col("count") > 1)
    is_hot = _all_words_hot(word_cols[:-1], layout)
    context_cols = ["context_count", "context_followers"]
    contexts = (
        repeated.where(is_hot)
        .select(*word_cols[:-1], "count", "followers")
        .toDF(*word_cols[:-1], *context_cols)
    )
    ngrams = ngrams.where(~is_hot).unionByName(
        ngrams.where(is_hot).drop(*context_cols).join(contexts, word_cols[:-1])
    )
    suffixes = repeated.select(*word_cols[:-1], "probability").toDF(
        *word_cols[1:], "shorter_probability"
    )
    backoff_mass = col("context_followers") * col("shorter_probability")
    smoothed_count = col("count") - 1 + backoff_mass
    value_cols = (smoothed_count / col("context_count")).alias("probability"), (
        smoothed_count / backoff_mass
    ).alias("gain")
    return ngrams.join(suffixes, word_cols[1:]).select(
        *word_cols, "count", "followers", *value_cols
    )


def _write_tries(levels: list[DataFrame], model: NgramModel) -> None:
    """Write a trie file for every shard, including empty ones, so that a missing file is always an error."""
    layout = model.layout
    spark = levels[0].sparkSession
    exchange = Exchange(layout.order + 2, layout.shards, layout.shard_of)

    def send_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(part.shape[1] for part in buffer) >= BUNDLE_RECORDS:
                yield exchange.send(np.hstack(buffer))
                buffer = []
        if buffer:
            yield exchange.send(np.hstack(buffer))

    def write_shard(blocks: pa.Table) -> pa.Table:
        records = np.hstack(
            [bundle for _, bundle in exchange.bundles(blocks.to_batches())]
        )
        save_trie(
            model.shard_file(blocks["place"][0].as_py()),
            Trie.encode(records[:-2], records[-2], records[-1]),
        )
        return blocks.select(["place"])[:1]

    backoff = when(col("followers") > 0, col("followers") / col("count")).otherwise(1.0)
    weight = (
        rint(log10(col("gain") * backoff) / WEIGHT_QUANTIZATION_STEP)
        .cast("long")
        .alias("weight")
    )
    entries = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), levels)
    entries = entries.select(*_word_column_names(layout.order), weight, "count").fillna(
        NO_WORD_ID
    )
    empty_blocks = spark.range(layout.shards).select(
        "id", lit(encode_records(np.empty((exchange.width, 0), np.int64)))
    )
    blocks = exchange.deliver(entries.mapInArrow(send_entries, BLOCK_SCHEMA)).union(
        empty_blocks
    )
    shards = blocks.repartition(
        min(layout.shards, get_shuffle_partitions(spark)), "place"
    ).groupBy("place")
    shards.applyInArrow(write_shard, "place long").write.format("noop").mode(
        "append"
    ).save()
