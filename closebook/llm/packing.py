"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Documents are hash-partitioned into streams of bounded length, and each stream is packed online by its own task. An
array counts the open windows (bins) at each fill level. Each document goes to the level that minimizes the sum of
squared counts, which keeps many different gap sizes available, so later documents often fit one exactly.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    first,
    lit,
    pmod,
    repeat,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from closebook.llm.batches import iter_text_chunks
from closebook.llm.expressions import row_key
from closebook.llm.prefix_sums import with_exclusive_prefix_sum
from closebook.llm.tokenization import (
    TOKEN_ID_DTYPE,
    get_smallest_id_dtype,
    worker_encoder,
)
from closebook.operators.skew import skew_safe_aggregate
from closebook.session import add_package_to_worker_path
from closebook.workspace import stage

_PIECE_SCHEMA = "doc_id long, copy long, doc_tokens long, start long, ids binary"
_PLACED_PIECE_SCHEMA = f"{_PIECE_SCHEMA}, length long, sequence_id long, offset long"
_ROWS_PER_BATCH = 1024


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    copy: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def part(self, begin: int, end: int) -> "Piece":
        return self._replace(
            start=self.start + begin,
            ids=self.ids[
                begin * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize
            ],
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    *,
    capacity: int = 4096,
    min_gap: int | None = 8,
    docs_per_stream: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are ``doc_id``, ``copy``, ``doc_tokens``, ``start``, ``ids`` (little-endian 32-bit integers),
    ``length``, and the piece's location as ``sequence_id`` and ``offset``.

    Each document is terminated with ``end_id``, so an empty document is that single token. A document longer than
    ``capacity`` is split into full sequences and its remainder is packed normally. Ties go to the highest fill level.
    At the end of a stream, the emptiest open windows are split to fill gaps of at least ``min_gap`` in the others;
    pass None to disable this. No rows are dropped: rows with a duplicate or null id are numbered by ``copy`` and
    assigned to streams independently. The result depends only on the rows and parameters, not on input partitioning.
    """
    add_package_to_worker_path(docs.sparkSession)
    num_rows, num_ids = docs.agg(count("*"), count_distinct("doc_id")).first()
    numbered = (
        docs.select("doc_id", "text", lit(0).alias("copy"))
        if num_rows == num_ids
        else _number_duplicates(docs)
    )
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shuffled_as = get_smallest_id_dtype(definition, end_id)
    pieces = numbered.mapInArrow(
        partial(_tokenize, definition, end_id, capacity, shuffled_as), _PIECE_SCHEMA
    )
    streams = max(1, math.ceil(num_rows / docs_per_stream))
    shuffle_key = xxhash64("doc_id", "copy", "start", lit(seed))
    return (
        pieces.withColumn("stream", pmod(shuffle_key, lit(streams)).cast("int"))
        .repartitionById(streams, "stream")
        .sortWithinPartitions(shuffle_key, "doc_id", "copy", "start")
        .mapInArrow(
            partial(_pack_stream, capacity, min_gap, streams, shuffled_as),
            _PLACED_PIECE_SCHEMA,
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens``, piece start ``offsets`` and ``ids``.

    ``ids`` is padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    ids = concat(
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)), padding
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def find_best_fit_level(counts: np.ndarray, size: int) -> int:
    """Return the fill level of the window to add an item to, or 0 to open a new window.

    ``counts`` holds the number of open windows at each fill level.
    """
    source_counts = counts[: len(counts) - size]
    target_counts = counts[size:]
    cost_delta = 2 * (target_counts - source_counts) + 2
    # Empty and full windows are excluded from the sum of squares.
    cost_delta[0] -= 1
    cost_delta[-1] -= 1
    cost_delta[1:][source_counts[1:] == 0] = np.iinfo(counts.dtype).max
    return len(cost_delta) - 1 - int(np.argmin(cost_delta[::-1]))


def fill_windows(
    pieces: Iterable[Piece], capacity: int, min_gap: int | None
) -> Iterator[list[Piece]]:
    """Pack one stream, yielding each window as soon as it is full. Only open windows are kept in memory."""
    counts = np.zeros(capacity + 1, np.int32)
    open_windows: dict[int, list[list[Piece]]] = defaultdict(list)
    for piece in pieces:
        level = find_best_fit_level(counts, piece.length)
        window = open_windows[level].pop() if level else []
        window.append(piece)
        counts[level] = len(open_windows[level])
        level += piece.length
        if level == capacity:
            yield window
        else:
            open_windows[level].append(window)
            counts[level] += 1
    remaining = deque(
        window
        for level in sorted(open_windows, reverse=True)
        for window in open_windows[level]
    )
    yield from (
        remaining
        if min_gap is None
        else _consolidate_windows(remaining, capacity, max(min_gap, 1))
    )


def _consolidate_windows(
    windows: deque[list[Piece]], capacity: int, min_gap: int
) -> Iterator[list[Piece]]:
    """Fill the gaps in the fullest windows with pieces taken from the emptiest."""
    while windows:
        window = windows.popleft()
        gap = capacity - sum(piece.length for piece in window)
        while windows and gap >= min_gap:
            piece = windows[-1].pop()
            if piece.length > gap:
                windows[-1].append(piece.part(gap, piece.length))
            elif not windows[-1]:
                windows.pop()
            window.append(piece.part(0, gap))
            gap -= window[-1].length
        yield window


def _number_duplicates(docs: DataFrame) -> DataFrame:
    """Number each id's rows from 0. Identical rows are pre-aggregated so no task receives all rows of a skewed id."""
    keyed = docs.select("doc_id", row_key().alias("key"), "text")
    counts = stage(keyed.groupBy("doc_id", "key").count(), "row-counts")
    offset = col("before")
    counts = with_exclusive_prefix_sum(
        counts, ["doc_id"], col("key.text_hash"), col("count")
    )
    copies = counts.select(
        "doc_id",
        "key",
        explode(sequence(offset, offset + col("count") - 1)).alias("copy"),
    )
    texts = skew_safe_aggregate(keyed, ["key"], text=first("text"))
    return copies.repartition("key", "copy").join(texts, "key").drop("key")


def _tokenize(
    definition: str,
    end_id: int,
    capacity: int,
    shuffled_as: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(definition)
    eos = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    for chunk in iter_text_chunks(batches):
        rows = zip(
            chunk["doc_id"].to_pylist(),
            chunk["copy"].to_pylist(),
            encoder.encode(chunk["text"]),
            strict=True,
        )
        docs = (
            Piece(doc_id, copy, len(ids) // TOKEN_ID_DTYPE.itemsize + 1, 0, ids + eos)
            for doc_id, copy, ids in rows
        )
        pieces = (
            doc.part(begin, begin + capacity)
            for doc in docs
            for begin in range(0, doc.length, capacity)
        )
        yield from _to_record_batches(
            (_cast_token_ids(piece, TOKEN_ID_DTYPE, shuffled_as) for piece in pieces),
            Piece._fields,
        )


def _pack_stream(
    capacity: int,
    min_gap: int | None,
    streams: int,
    shuffled_as: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(i, _ROWS_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _ROWS_PER_BATCH)
    )
    get_piece_fields = itemgetter(*Piece._fields)

    def iter_packed_rows() -> Iterator[tuple]:
        for stream, rows in groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("stream")
        ):
            pieces = (
                _cast_token_ids(
                    Piece(*get_piece_fields(row)), shuffled_as, TOKEN_ID_DTYPE
                )
                for row in rows
            )
            for window_index, window in enumerate(
                fill_windows(pieces, capacity, min_gap)
            ):
                offset = 0
                for piece in window:
                    yield *piece, piece.length, window_index * streams + stream, offset
                    offset += piece.length

    return _to_record_batches(
        iter_packed_rows(), (*Piece._fields, "length", "sequence_id", "offset")
    )


def _cast_token_ids(piece: Piece, from_dtype: np.dtype, to_dtype: np.dtype) -> Piece:
    return piece._replace(
        ids=np.frombuffer(piece.ids, from_dtype).astype(to_dtype).tobytes()
    )


def _to_record_batches(
    rows: Iterator[tuple], col_names: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(name, pa.binary() if name == "ids" else pa.int64()) for name in col_names]
    )
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows, strict=True)], schema=schema
        )
