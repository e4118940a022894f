"""Shuffle per-token records as compressed integer blocks, costing a few bytes per record instead of a full row."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from closebook.llm.batches import runs

BLOCK_SCHEMA = "place long, block binary"
BUNDLE_RECORDS = 300_000
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Sentinel for a value that does not fit in 32 bits and is stored separately.
_WIDE_VALUE_MARKER = 0xFFFFFFFF


@dataclass(frozen=True)
class Exchange:
    """Shuffles records (the columns of an array with ``width`` rows) to the partitions assigned by ``place_of``.

    A task never splits its records into more than ``fan_out`` blocks. If the partition count ``places`` exceeds that,
    records are routed to progressively narrower partition ranges over several shuffle rounds, so blocks stay large
    at any scale.
    """

    width: int
    places: int
    place_of: Callable[[np.ndarray], np.ndarray]
    fan_out: int = 1024

    def send(self, records: np.ndarray) -> pa.RecordBatch:
        """Encode records as ``BLOCK_SCHEMA`` rows for the first shuffle round. Runs on executors."""
        return self._cut(records, self._spans()[0])

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Reshuffle the blocks from ``send`` until each contains the records of a single partition (``place``)."""
        for span in self._spans()[1:]:
            blocks = cluster_blocks_by_partition(blocks).mapInArrow(
                partial(self._pass_on, span), BLOCK_SCHEMA
            )
        return blocks

    def bundles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(partition_id, records)`` in chunks of about ``BUNDLE_RECORDS`` records. Runs on executors."""
        current_partition = None
        buffer = []
        num_buffered = 0
        for batch in batches:
            for partition_id, block in zip(
                batch["place"].to_pylist(), batch["block"], strict=True
            ):
                if buffer and (
                    partition_id != current_partition or num_buffered >= BUNDLE_RECORDS
                ):
                    records = np.hstack(buffer)
                    buffer = []
                    num_buffered = 0
                    yield current_partition, records
                current_partition = partition_id
                buffer.append(decode_records(block.as_py(), self.width))
                num_buffered += buffer[-1].shape[1]
        if buffer:
            yield current_partition, np.hstack(buffer)

    def _spans(self) -> list[int]:
        """Return the number of partitions that share a block in each shuffle round."""
        spans = [1]
        while spans[0] * self.fan_out < self.places:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _cut(self, records: np.ndarray, span: int) -> pa.RecordBatch:
        range_ids = self.place_of(records) % self.places // span
        order = np.argsort((range_ids % self.fan_out).astype(np.uint16), kind="stable")
        range_ids, records = range_ids[order], records.take(order, axis=1)
        run_slices = runs(range_ids)
        partition_ids = pa.array(
            [range_ids[run.start] * span for run in run_slices], pa.int64()
        )
        blocks = pa.array(
            [encode_records(records[:, run]) for run in run_slices], pa.binary()
        )
        return pa.record_batch({"place": partition_ids, "block": blocks})

    def _pass_on(
        self, span: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (self._cut(records, span) for _, records in self.bundles(batches))


def cluster_blocks_by_partition(blocks: DataFrame) -> DataFrame:
    """Cluster blocks by ``place``, letting Spark split a skewed partition across several tasks."""
    return blocks.hint("rebalance", "place").sortWithinPartitions("place")


def encode_records(records: np.ndarray) -> bytes:
    """Serialize and compress the record count, each field's low 32 bits as byte planes, and any overflow values."""
    values = records.view(np.uint64)
    values_u32 = np.minimum(values, _WIDE_VALUE_MARKER).astype("<u4", order="C")
    byte_planes = values_u32[..., None].view(np.uint8).transpose(0, 2, 1).copy()
    parts = (
        records.shape[1].to_bytes(8, "little"),
        byte_planes.tobytes(),
        values[values_u32 == _WIDE_VALUE_MARKER].tobytes(),
    )
    return zstandard.compress(b"".join(parts), 1)


def decode_records(block: bytes, num_fields: int) -> np.ndarray:
    """Decode a block produced by ``encode_records``."""
    raw = zstandard.decompress(block)
    num_records = int.from_bytes(raw[:8], "little")
    byte_planes = np.frombuffer(raw, np.uint8, 4 * num_fields * num_records, 8).reshape(
        num_fields, 4, num_records
    )
    values_u32 = np.stack([byte_planes[:, byte] for byte in range(4)], axis=2).view(
        "<u4"
    )[..., 0]
    records = values_u32.astype(np.int64)
    records[values_u32 == _WIDE_VALUE_MARKER] = np.frombuffer(
        raw, "<i8", offset=8 + byte_planes.size
    )
    return records


def hash_records(fields: Iterable[np.ndarray]) -> np.ndarray:
    """Return a non-negative, evenly distributed hash for each record."""
    hashes = np.uint64(0)
    for field in fields:
        hashes = (hashes ^ field.view(np.uint64)) * _GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)
    return (hashes * _GOLDEN_RATIO_64 >> np.uint64(24)).view(np.int64)


def sum_by_key(records: np.ndarray, num_key_fields: int) -> np.ndarray:
    """Group records by their first ``num_key_fields`` fields and sum the remaining fields."""
    names = [str(i) for i in range(len(records))]
    grouped = pa.table(list(records), names).group_by(
        names[:num_key_fields], use_threads=False
    )
    summed = grouped.aggregate([(name, "sum") for name in names[num_key_fields:]])
    return np.stack([column.to_numpy() for column in summed.columns])
