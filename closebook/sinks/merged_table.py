"""A bucketed aggregate table with incremental merges whose cost scales with batch size rather than table size."""

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from closebook.sinks.tables import read_partitions
from closebook.workspace import exists, make_folder, scratch_scope, stage_with_metrics

_ENTRY_SCHEMA = "batch_id string, buckets int, slots map<int, int>"
_SLOTS_TYPE = pa.map_(pa.int32(), pa.int32())


@dataclass(frozen=True)
class TableVersion:
    """A committed table version. ``slots`` maps each non-empty bucket to its active slot."""

    number: int
    batch_id: str | None
    buckets: int
    slots: dict[int, int] = field(default_factory=dict)


class MergedTable:
    """A table hash-bucketed by ``keys``. Merges are idempotent per batch and assume a single writer at a time.

    Each bucket has two slot directories. A merge rewrites the inactive slot of every affected bucket and then commits
    the active slots to the log, so an interrupted merge has no effect and at most one old copy is retained. A DataFrame
    returned by ``read`` stays valid through the next merge. The first merge fixes the number of ``buckets``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int = 1,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._keys, self._buckets = keys, buckets

    def version(self) -> TableVersion:
        """Return the current version (0 before the first merge), using binary search to avoid listing the log."""

        def is_missing(number: int) -> bool:
            return not exists(self._spark, f"{self._entry(number)}/_SUCCESS")

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        number = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not number:
            return TableVersion(0, None, self._buckets)
        entry = (
            self._spark.read.schema(_ENTRY_SCHEMA).parquet(self._entry(number)).first()
        )
        return TableVersion(number, entry.batch_id, entry.buckets, entry.slots)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the table at ``version``, which defaults to the current version."""
        version = version or self.version()
        return self._rows(version, version.slots)

    def merge(
        self,
        batch_id: str | int,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> bool:
        """Overwrite the buckets affected by ``changes`` with ``combine(existing_rows, changes)``.

        Returns False without writing anything if the batch has already been merged.
        """
        version, batch_id = self.version(), str(batch_id)
        if batch_id == version.batch_id or exists(self._spark, self._receipt(batch_id)):
            return False
        if version.number:
            make_folder(self._spark, self._receipt(version.batch_id))
        with scratch_scope(self._spark):
            changes, metrics = stage_with_metrics(
                changes, "changes", touched=collect_set(self._bucket(version))
            )
            new_slots = self._write_spares(
                combine(self._rows(version, metrics["touched"]), changes), version
            )
        slots = {
            bucket: slot
            for bucket, slot in version.slots.items()
            if bucket not in metrics["touched"]
        } | new_slots
        entry = pa.table(
            {
                "batch_id": [batch_id],
                "buckets": [version.buckets],
                "slots": pa.array([slots], _SLOTS_TYPE),
            }
        )
        self._spark.createDataFrame(entry, _ENTRY_SCHEMA).write.parquet(
            self._entry(version.number + 1), "overwrite"
        )
        return True

    def _entry(self, number: int) -> str:
        return f"{self._path}/log/version={number}"

    def _receipt(self, batch_id: str) -> str:
        """Return the path of the marker directory that records a batch merged before the latest one."""
        return f"{self._path}/merged/{hashlib.sha256(batch_id.encode()).hexdigest()}"

    def _bucket(self, version: TableVersion) -> Column:
        return pmod(xxhash64(*self._keys), lit(version.buckets)).cast("int")

    def _rows(self, version: TableVersion, buckets: Collection[int]) -> DataFrame:
        path = f"{self._path}/rows"
        slot_dirs = [
            f"{path}/bucket={bucket}/slot={slot}"
            for bucket, slot in version.slots.items()
            if bucket in buckets
        ]
        return read_partitions(self._spark, path, slot_dirs, self._schema).select(
            *self._schema.names
        )

    def _write_spares(self, df: DataFrame, version: TableVersion) -> dict[int, int]:
        """Write each bucket to its inactive slot and return the new slot of each non-empty bucket."""
        slot_0_buckets = {bucket for bucket, slot in version.slots.items() if slot == 0}
        observation = Observation()
        bucketed_df = (
            df.to(self._schema)
            .withColumn("bucket", self._bucket(version))
            .hint("rebalance", "bucket")
        )
        bucketed_df = bucketed_df.withColumn(
            "slot", col("bucket").isin(*slot_0_buckets).cast("int")
        )
        writer = bucketed_df.observe(
            observation, collect_set("bucket").alias("filled")
        ).write.partitionBy("bucket", "slot")
        writer.save(
            f"{self._path}/rows",
            "parquet",
            "overwrite",
            partitionOverwriteMode="dynamic",
        )
        return {
            bucket: int(bucket in slot_0_buckets)
            for bucket in observation.get["filled"]
        }
