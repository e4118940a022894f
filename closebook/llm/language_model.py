"""Score texts with a sharded n-gram model.

No task ever loads the whole model. N-grams are shuffled to their shards, each task memory-maps only the trie files it
needs, and per-document partial sums are shuffled back.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from closebook.llm.batches import iter_text_chunks
from closebook.llm.ngram_layout import START, NgramLayout, sort_by_prefix
from closebook.llm.ngram_trie import memory_map_table, open_trie, write_table
from closebook.llm.record_exchange import (
    BLOCK_SCHEMA,
    Exchange,
    cluster_blocks_by_partition,
    hash_records,
    sum_by_key,
)
from closebook.session import add_package_to_worker_path

# Stored log10 weights are quantized to multiples of this step, so each takes about 12 bits.
WEIGHT_QUANTIZATION_STEP = 1 / 512
# The base score is also summed in fixed point, so that it does not depend on summation order.
_BASE_QUANTIZATION_STEP = 2.0**-32
# Bump whenever the file format or word hashing changes. An incompatible model would silently give wrong scores.
_FORMAT_VERSION = b"2"
_NULL_ID_SENTINEL = -(2**63)
_SUM_COLUMNS = ("n_tokens", "n_known", "base", "weight")


@dataclass(frozen=True)
class NgramModel:
    """A model written by ``train_ngram_model``. Its folder must be accessible to PyArrow on every executor."""

    folder: str
    layout: NgramLayout
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def load(cls, folder: str) -> "NgramModel":
        """Load a saved model. Raises ValueError if it was written by an incompatible version of the library."""
        table = memory_map_table(f"{folder}/model.arrow")
        if table.schema.metadata.get(b"format") != _FORMAT_VERSION:
            raise ValueError(
                f"The model in {folder} has another format. Train it again."
            )
        *layout_args, train_tokens, distinct_tokens = json.loads(
            table.schema.metadata[b"sizes"]
        )
        return cls(
            folder,
            NgramLayout(*layout_args, table["word"].to_numpy()),
            train_tokens,
            distinct_tokens,
        )

    def save(self) -> None:
        """Write the metadata file read by ``load``. It is written after the shards and marks the model as complete."""
        layout = self.layout
        sizes = [
            layout.order,
            layout.shards,
            layout.hot_words,
            self.train_tokens,
            self.distinct_tokens,
        ]
        table = pa.table(
            {"word": layout.common_words},
            metadata={"format": _FORMAT_VERSION, "sizes": json.dumps(sizes)},
        )
        write_table(f"{self.folder}/model.arrow", table)

    def shard_file(self, shard: int) -> str:
        return f"{self.folder}/{shard // 1000:05}/shard-{shard:08}.arrow"

    @property
    def unknown_probability(self) -> float:
        """The probability of an out-of-vocabulary word under add-half smoothing."""
        return 0.5 / (self.train_tokens + 0.5 * (self.distinct_tokens + 1))

    def score(self, docs_df: DataFrame, *, docs_per_place: int = 4096) -> DataFrame:
        """Return one row per ``doc_id`` with ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10
        probability), ``base_score`` (log10 probability under the add-half unigram model) and ``perplexity``.

        An empty text has one token, the end marker. Rows with the same id, or a null id, form one document: each row
        is scored as a separate text, and the results are summed.
        """
        add_package_to_worker_path(docs_df.sparkSession)
        request_exchange = Exchange(
            self.layout.order + 2, self.layout.shards, self.layout.shard_of
        )
        num_partitions = max(1, math.ceil(docs_df.count() / docs_per_place))
        response_exchange = Exchange(
            1 + len(_SUM_COLUMNS),
            num_partitions,
            lambda records: hash_records(records[:1]),
        )

        def emit_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                yield request_exchange.send(
                    self.layout.windows(
                        chunk["text"],
                        chunk["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy(),
                    )
                )

        def look_up_ngrams(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                response_exchange.send(self._look_up(shard, records))
                for shard, records in request_exchange.bundles(batches)
            )

        def sum_by_document(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, records in response_exchange.bundles(batches):
                yield pa.record_batch(
                    list(sum_by_key(records, 1)), ["doc_id", *_SUM_COLUMNS]
                )

        requests_df = request_exchange.deliver(
            docs_df.select(col("doc_id").cast("long"), "text").mapInArrow(
                emit_requests, BLOCK_SCHEMA
            )
        )
        responses_df = response_exchange.deliver(
            cluster_blocks_by_partition(requests_df).mapInArrow(
                look_up_ngrams, BLOCK_SCHEMA
            )
        )
        partitioned_df = responses_df.repartition("place").sortWithinPartitions("place")
        partial_sums_df = partitioned_df.mapInArrow(
            sum_by_document,
            ", ".join(f"{name} long" for name in ("doc_id", *_SUM_COLUMNS)),
        )
        totals_df = partial_sums_df.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        all_unknown_score = col("n_tokens") * math.log10(self.unknown_probability)
        score = all_unknown_score + col("weight") * WEIGHT_QUANTIZATION_STEP
        return totals_df.select(
            nullif("doc_id", lit(_NULL_ID_SENTINEL)).alias("doc_id"),
            "n_tokens",
            "n_known",
            (all_unknown_score + col("base") * _BASE_QUANTIZATION_STEP).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )

    def _look_up(self, shard: int, records: np.ndarray) -> np.ndarray:
        """Return one shard's contribution to each document's ``_SUM_COLUMNS``."""
        records = sort_by_prefix(records, self.layout.order)
        ngrams = records[:-2]
        doc_ids = records[-2]
        occurrences = records[-1]
        weights, train_counts = open_trie(self.shard_file(shard)).look_up(ngrams)
        is_owned = self.layout.own(records)
        n_tokens = occurrences * (is_owned[0] & (ngrams[0] != START))
        base = np.rint(
            np.log10(2.0 * train_counts + 1) / _BASE_QUANTIZATION_STEP
        ).astype(np.int64)
        weight = occurrences * (weights * is_owned).sum(axis=0)
        return sum_by_key(
            np.stack(
                [
                    doc_ids,
                    n_tokens,
                    n_tokens * (train_counts > 0),
                    n_tokens * base,
                    weight,
                ]
            ),
            1,
        )
