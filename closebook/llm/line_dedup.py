"""Remove lines that appear in many documents, using LSM-style sorted runs of line hashes.

Each line is normalized by trimming ASCII whitespace and lowercasing A-Z. Only the 128-bit hash of the normalized line
is stored or shuffled. Blank lines are never counted or removed.
"""

import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from closebook.llm.expressions import (
    WHITESPACE_CHARS,
    ascii_lower,
    bind_once,
    row_key,
    text_or_empty,
)
from closebook.session import get_shuffle_partitions
from closebook.workspace import list_completed_tables, new_scratch_path, stage

_RUN_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-buckets-(\d+)-docs-(\d+)")


@dataclass(frozen=True)
class SortedRun:
    """Line hashes and their document counts for batches ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    rows: DataFrame

    @property
    def batches(self) -> int:
        return self.end - self.first


class LineCountStore:
    """Tracks each line's document frequency, up to ``min_docs``, for a corpus that arrives in batches.

    All runs are tables with the same bucketing and sort order on the line hash, so joining a batch to a run shuffles
    only the batch. A sort-merge anti join drops the lines already known to be common, and the rest of the batch is
    written as a new run. Every ``fanout`` runs in a level are compacted into one run in the next level, which keeps
    the number of runs small.

    Reopening a folder resumes after its last completed run. Runs superseded by compaction are ignored and left for
    the storage lifecycle policy to delete. Each document must appear in only one batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        min_docs: int = 10,
        fanout: int = 3,
        buckets: int | None = None,
    ) -> None:
        if min_docs < 1 or fanout < 2:
            raise ValueError("min_docs must be at least 1, and fanout at least 2.")
        self.spark = spark
        self.folder = folder
        self.min_docs = min_docs
        self.fanout = fanout
        self.buckets = buckets or get_shuffle_partitions(spark)
        self.runs: list[SortedRun] = []
        matches = filter(
            None, map(_RUN_NAME_PATTERN.fullmatch, list_completed_tables(spark, folder))
        )
        stored_runs = [tuple(map(int, match.groups())) for match in matches]
        for first, end, stored_buckets, stored_min_docs in sorted(
            stored_runs, key=lambda run: (run[0], -run[1])
        ):
            if stored_min_docs != min_docs:
                raise ValueError(
                    f"The runs in {folder} count up to {stored_min_docs} documents, not {min_docs}."
                )
            if first == self.batches:
                self.buckets = stored_buckets
                self.runs.append(self._open(first, end))

    @property
    def batches(self) -> int:
        """The number of batches added so far."""
        return self.runs[-1].end if self.runs else 0

    def add(self, lines_df: DataFrame) -> None:
        """Add the line counts from a batch of ``hash_lines`` output. Rows that share an id count as one document."""
        counts_df = lines_df.groupBy("line").agg(
            count_distinct(struct("key.doc_id")).alias("docs")
        )
        for run in self.runs:
            counts_df = counts_df.join(
                run.rows.where(col("docs") >= self.min_docs).hint("merge"),
                "line",
                "left_anti",
            )
        self.runs.append(self._write(self.batches, self.batches + 1, counts_df))
        while (
            len(
                level_runs := [
                    run for run in self.runs if run.batches <= self.runs[-1].batches
                ]
            )
            >= self.fanout
        ):
            level_runs = [run for run in self.runs if run.first >= level_runs[0].first]
            self.runs[-len(level_runs) :] = [
                self._write(
                    level_runs[0].first, level_runs[-1].end, _merge_runs(level_runs)
                )
            ]

    def common_lines(self) -> DataFrame:
        """Return the ``line`` hashes seen in at least ``min_docs`` documents so far."""
        if not self.runs:
            return self.spark.range(0).select(lit(b"").alias("line"))
        return stage(
            _merge_runs(self.runs).where(col("docs") >= self.min_docs).select("line"),
            "common-lines",
        )

    def _path(self, first: int, end: int) -> str:
        return f"{self.folder}/batches-{first}-{end}-buckets-{self.buckets}-docs-{self.min_docs}"

    def _write(self, first: int, end: int, counts_df: DataFrame) -> SortedRun:
        table_name = f"line_run_{uuid.uuid4().hex}"
        writer = (
            counts_df.repartition(self.buckets, "line")
            .write.bucketBy(self.buckets, "line")
            .sortBy("line")
        )
        writer.saveAsTable(
            table_name, format="parquet", mode="overwrite", path=self._path(first, end)
        )
        return SortedRun(first, end, self._detach(table_name))

    def _open(self, first: int, end: int) -> SortedRun:
        table_name = f"line_run_{uuid.uuid4().hex}"
        path = self._path(first, end).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} (line BINARY, docs BIGINT) USING parquet "
            f"CLUSTERED BY (line) SORTED BY (line) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )
        return SortedRun(first, end, self._detach(table_name))

    def _detach(self, table_name: str) -> DataFrame:
        """Load a table and drop its catalog entry.

        Spark only reads bucketing metadata from the catalog. The DataFrame retains that metadata, and the data files
        remain, after the table is dropped.
        """
        df = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return df


def drop_common_lines(
    docs_df: DataFrame,
    *,
    min_docs: int = 10,
    batches: int = 4,
    fanout: int = 3,
    with_counts: bool = True,
) -> DataFrame:
    """Remove every line whose normalized form appears in at least ``min_docs`` documents.

    Documents are hash-partitioned by id into ``batches`` batches. All batches are counted before any line is removed,
    so the number of batches does not affect the result. See ``remove_lines`` for the output schema.
    """
    spark = docs_df.sparkSession
    batched_df = hash_lines(docs_df).withColumn(
        "batch", pmod(xxhash64("key.doc_id"), lit(batches))
    )
    scratch_path = new_scratch_path(spark, "line-hashes")
    batched_df.write.partitionBy("batch").parquet(scratch_path)
    lines_df = spark.read.schema(batched_df.schema).parquet(scratch_path)
    store = LineCountStore(
        spark, new_scratch_path(spark, "line-runs"), min_docs=min_docs, fanout=fanout
    )
    for batch_id in range(batches):
        store.add(lines_df.where(col("batch") == batch_id))
    return remove_lines(docs_df, lines_df, store.common_lines(), with_counts)


def clean_batch(
    docs_df: DataFrame, store: LineCountStore, batch_id: int | None = None
) -> DataFrame:
    """Add a new batch to ``store`` and return it with all currently common lines removed.

    To make retries idempotent, pass a zero-based ``batch_id``, as in Structured Streaming. A batch that is already in
    the store is then cleaned without being counted again, and a gap in the batch ids raises ValueError.
    """
    if batch_id is not None and not 0 <= batch_id <= store.batches:
        raise ValueError(
            f"The next batch of {store.folder} is number {store.batches}, not {batch_id}."
        )
    lines_df = stage(hash_lines(docs_df), "line-hashes")
    if batch_id in (None, store.batches):
        store.add(lines_df)
    return remove_lines(docs_df, lines_df, store.common_lines())


def hash_lines(docs_df: DataFrame) -> DataFrame:
    """Return the row ``key``, zero-based ``position`` and normalized hash (``line``) of each non-blank line."""
    lines_df = docs_df.select(row_key().alias("key"), "text").select(
        "key", posexplode(split("text", "\n"))
    )
    trimmed_df = lines_df.select(
        "key",
        col("pos").alias("position"),
        btrim("col", lit(WHITESPACE_CHARS)).alias("line"),
    )
    return trimmed_df.where(col("line") != "").withColumn(
        "line", unhex(md5(ascii_lower(col("line"))))
    )


def remove_lines(
    docs_df: DataFrame,
    lines_df: DataFrame,
    blocklist_df: DataFrame,
    with_counts: bool = True,
) -> DataFrame:
    """Return every row of ``docs_df`` with the lines whose hash is in ``blocklist_df`` removed from ``text``.

    ``with_counts`` adds ``n_lines`` (before removal) and ``n_dropped``. Null or empty text counts as one empty line,
    and a document that loses all its lines is kept with empty text. Duplicate rows are preserved, and rows with a
    shared or null id are each cleaned based on their own text.
    """
    matched_df = lines_df.join(blocklist_df.hint("merge"), "line", "left_semi")
    dropped_df = stage(
        matched_df.groupBy("key").agg(collect_set("position").alias("dropped")),
        "dropped-lines",
    )
    keyed_df = docs_df.select(
        row_key().alias("key"),
        struct("*").withField("text", text_or_empty()).alias("row"),
    )
    dropped_positions = coalesce("dropped", array())
    all_lines = split("row.text", "\n")

    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), dropped_positions),
            lambda i: lines[i],
        )

    cleaned_row = col("row").withField(
        "text", array_join(bind_once(all_lines, filter_lines), "\n")
    )
    if with_counts:
        cleaned_row = cleaned_row.withField("n_lines", size(all_lines).cast("long"))
        cleaned_row = cleaned_row.withField(
            "n_dropped", size(dropped_positions).cast("long")
        )
    return (
        keyed_df.join(dropped_df, "key", "left")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _merge_runs(runs: list[SortedRun]) -> DataFrame:
    """Sum document counts across runs with sort-merge joins, smallest run first.

    A union followed by an aggregation would give wrong results: Spark 4.1 treats a union of bucketed scans as
    bucketed and skips the shuffle, but still reads the scans as separate partitions.
    """

    def merge_counts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        joined_df = left_df.join(
            right_df.toDF("line", "more").hint("merge"), "line", "full"
        )
        return joined_df.select(
            "line", (zeroifnull("docs") + zeroifnull("more")).alias("docs")
        )

    return reduce(merge_counts, (run.rows for run in reversed(runs)))
