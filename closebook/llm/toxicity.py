"""A toxicity classifier: boosted trees over dense text features, calibrated to probabilities.

The lexicon behind the features is also learned from the labels, so it adapts to the languages they cover. Training
features use out-of-fold lexicon weights, which avoids target leakage and matches what the trees see on unseen text.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from closebook.llm.batches import get_chunk_slices, runs, iter_text_chunks
from closebook.llm.boosting import CalibratedTrees
from closebook.llm.expressions import bind_once, text_or_empty, words
from closebook.llm.toxicity_features import FEATURE_NAMES, TIER_THRESHOLDS, Reading
from closebook.session import add_package_to_worker_path
from closebook.workspace import staged_for_now

NUM_FOLDS = 4
# A term's weight is the toxic fraction of the texts that contain it, minus this many standard errors.
_WILSON_Z_SCORE = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of ``terms`` with their ``weights``, and the trees. Its size is bounded by the training parameters."""

    terms: pa.Array
    weights: np.ndarray
    trees: CalibratedTrees

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, based on the text alone. Null is scored as an empty string."""
        add_package_to_worker_path(SparkSession.active())

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            features = [
                Reading.of(texts[chunk]).features(self.terms, self.weights)
                for chunk in get_chunk_slices(texts)
            ]
            return pa.array(self.trees.predict(np.vstack(features)))

        return toxicity(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged, in one pass without a shuffle."""
    return docs.where(model.score(col("text")) < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 30_000,
    max_terms: int = 20_000,
    known_terms: Sequence[str] = (),
    trees: int = 40,
    depth: int = 3,
    rate: float = 0.3,
) -> ToxicityModel:
    """Fit on at most ``max_rows`` labeled documents, sampled by hash, and learn a lexicon of at most ``max_terms``.

    ``labels`` has a ``doc_id`` and a ``label``, 1 for toxic. ``known_terms`` are added to the lexicon at full weight.
    Null labels and ids are ignored, an id with both labels is toxic, and duplicate texts count once. With no toxic
    examples, or no examples at all, every text scores 0.
    """
    add_package_to_worker_path(docs.sparkSession)
    with staged_for_now(
        _sample_labeled_docs(docs, labels, max_rows), "toxicity-sample"
    ) as sample:
        lexicon = _learn_lexicon(sample, max_terms)
        terms = pa.array(
            [*(term.lower() for term in known_terms), *lexicon["term"].to_pylist()],
            pa.string(),
        )
        weights = np.array(
            [
                *([[1.0] * (NUM_FOLDS + 1)] * len(known_terms)),
                *lexicon["weights"].to_pylist(),
            ]
        )
        weights = weights.reshape(-1, NUM_FOLDS + 1).T
        schema = "turn long, fold int, label int, features array<double>"
        featurized = (
            sample.mapInArrow(partial(_extract_features, terms, weights), schema)
            .toArrow()
            .sort_by("turn")
        )
    features = (
        featurized["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    targets = featurized["label"].to_numpy()
    folds = featurized["fold"].to_numpy()
    return ToxicityModel(
        terms,
        weights[NUM_FOLDS],
        CalibratedTrees.fit(features, targets, folds, trees, depth, rate),
    )


def _sample_labeled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return each sampled document's ``text``, ``label`` and ``fold``. Only the bounded list of ids is broadcast."""
    valid_labels = labels.select(
        "doc_id", (col("label").cast("int") == 1).cast("int").alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_ids = (
        valid_labels.withColumn("turn", xxhash64("doc_id"))
        .orderBy("turn")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    texts = texts.groupBy("turn", "label").agg(F.min("text").alias("text"))
    by_minhash = texts.groupBy(
        bind_once(words(col("text")), _min_shingle_hash).alias("likeness"), "label"
    )
    deduped = by_minhash.agg(
        F.min("turn").alias("turn"), min_by("text", "turn").alias("text")
    )
    with_folds = deduped.select(
        "turn",
        "text",
        "label",
        pmod("likeness", lit(NUM_FOLDS)).cast("int").alias("fold"),
    )
    return with_folds.sortWithinPartitions("fold", "label")


def _min_shingle_hash(found: Column) -> Column:
    """Return a MinHash over five-word shingles, which most near-duplicates share.

    Without this deduplication, one frequently copied insult would put all its words in the lexicon.
    """
    num_shingles = greatest(size(found) - 4, lit(1))
    return array_min(
        transform(
            sequence(lit(1), num_shingles), lambda pos: xxhash64(F.slice(found, pos, 5))
        )
    )


def _learn_lexicon(sample: DataFrame, max_terms: int) -> pa.Table:
    """Return the top terms. ``weights`` holds one out-of-fold weight per fold, then the weight over all folds."""
    label_counts = dict(sample.groupBy("label").count().collect())
    base_rate = label_counts.get(1, 0) / max(sum(label_counts.values()), 1)
    term_counts = sample.mapInArrow(
        _count_terms, "term string, texts long, fold int, label int"
    )

    def sum_out_of_fold(value: Column, held_out_fold: int) -> Column:
        return F.sum(when(col("fold") != held_out_fold, value).otherwise(0))

    def compute_weight(held_out_fold: int) -> Column:
        doc_freq = col("texts")
        toxic_rate = _wilson_lower_bound(
            sum_out_of_fold(doc_freq * col("label"), held_out_fold),
            sum_out_of_fold(doc_freq, held_out_fold),
        )
        # A term whose toxic rate does not exceed the base rate carries no signal, however high the base rate is.
        return when(toxic_rate > base_rate + (1 - base_rate) / 4, toxic_rate).otherwise(
            0.0
        )

    weighted = term_counts.groupBy("term").agg(
        array(*map(compute_weight, range(NUM_FOLDS + 1))).alias("weights")
    )
    max_weight = array_max("weights")
    return (
        weighted.where(max_weight >= TIER_THRESHOLDS[0])
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )


def _wilson_lower_bound(positives: Column, total: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = _WILSON_Z_SCORE * sqrt(
        positives * (total - positives) / greatest(total, lit(1))
        + _WILSON_Z_SCORE**2 / 4
    )
    return (positives + _WILSON_Z_SCORE**2 / 2 - margin) / (total + _WILSON_Z_SCORE**2)


def _split_by_fold_and_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield ``(fold, label, rows)`` for each run of consecutive rows with the same fold and label."""
    for chunk in iter_text_chunks(batches):
        folds = chunk["fold"].to_numpy()
        labels = chunk["label"].to_numpy()
        for run in runs(2 * folds + labels):
            yield folds[run.start], labels[run.start], chunk[run]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for fold, label, batch in _split_by_fold_and_label(batches):
        terms, doc_freqs = Reading.of(batch["text"]).term_counts()
        columns = [
            terms,
            doc_freqs,
            np.full(len(terms), fold),
            np.full(len(terms), label),
        ]
        yield pa.record_batch(columns, ["term", "texts", "fold", "label"])


def _extract_features(
    terms: pa.Array, weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fold, _, batch in _split_by_fold_and_label(batches):
        features = Reading.of(batch["text"]).features(terms, weights[fold])
        yield batch.select(["turn", "fold", "label"]).append_column(
            "features", pa.array(list(features))
        )
