"""High watermarks that track each journal request's progress per period and destination.

Watermarks are append-only and are committed only after the corresponding output is complete. The maximum value is the
current watermark. Storing or exporting lines never advances the delivery watermark.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, inline, lit, when

from closebook.extracts.common import Extract, ExtractInputs
from closebook.extracts.journal import compute_high_water_marks
from closebook.functions.dates import initial_watermark
from closebook.functions.filters import is_flag_set
from closebook.functions.money import coalesce_zero
from closebook.operators.pruning import prune_books_by_journals
from closebook.plans.destinations import API, JSON, TABLE, TEXT
from closebook.plans.run import CloseRun
from closebook.sinks.tables import (
    append_new_rows,
    partition_path,
    read_partitions,
    read_table,
)
from closebook.workspace import has_data, stage, stage_with_metrics

WATERMARK_KEY = ["config_id", "fiscalyear", "period_name"]
WATERMARKS_SCHEMA = (
    "config_id bigint, fiscalyear int, period_name string, high_mark timestamp_ntz, low_mark timestamp_ntz, "
    "run_ts timestamp_ntz, run_no int"
)


@dataclass(frozen=True)
class JournalWindow:
    """The extraction window of one journal run: ``inputs`` whose requests have a ``low_mark`` and a ``high_mark``."""

    inputs: ExtractInputs
    folder: str
    destination: str
    run_no: int

    def without(self, config_ids: Sequence[int]) -> JournalWindow:
        """Return a copy of this window that excludes the given configs."""
        return replace(self, inputs=self.inputs.without(config_ids))

    def commit(self) -> None:
        """Advance the watermarks to the end of this window."""
        _append_atomically(
            self._marks(self.inputs.requests),
            _watermarks_path(self.folder, self.destination),
        )

    def queue(self, payloads: DataFrame) -> DataFrame:
        """Record the ``PAYLOAD_KEY`` of the payloads that contain this window's lines, before any is sent.

        Returns these keys plus those of earlier windows that the receiver has not yet fully accepted.
        """
        spark = payloads.sparkSession
        path = f"{self.folder}/queued/payloads"
        window_id = uuid.uuid4().hex
        watermarks = self._marks(self.inputs.requests)
        pending_payloads = payloads
        if has_data(spark, f"{self.folder}/queued/marks"):
            windows, metrics = stage_with_metrics(
                self._open_windows(watermarks), "windows", ids=collect_set("window_id")
            )
            partition_paths = [
                partition_path(path, "window_id", open_window_id)
                for open_window_id in metrics["ids"]
            ]
            schema = "config_id bigint, created timestamp_ntz, payload_id string, window_id string"
            backlog = read_partitions(spark, path, partition_paths, schema).join(
                windows, ["window_id", "config_id"], "semi"
            )
            pending_payloads = payloads.unionByName(backlog.drop("window_id"))
        payloads.write.parquet(partition_path(path, "window_id", window_id))
        _append_atomically(
            watermarks.withColumn("window_id", lit(window_id)),
            f"{self.folder}/queued/marks",
        )
        return pending_payloads

    def _open_windows(self, requests: DataFrame) -> DataFrame:
        """Return windows queued since each config's last accepted delivery, regardless of current period or watermarks."""
        spark = requests.sparkSession
        committed_by_config = read_watermarks(
            spark, self.folder, self.destination
        ).groupBy("config_id")
        return (
            _read_queued_watermarks(spark, self.folder)
            .join(requests, "config_id", "left_semi")
            .join(
                committed_by_config.agg(F.max("run_no").alias("accepted_in")),
                "config_id",
                "left",
            )
            .where(col("run_no") > coalesce_zero("accepted_in"))
        )

    def _marks(self, requests: DataFrame) -> DataFrame:
        return requests.select(
            *WATERMARK_KEY,
            "high_mark",
            "low_mark",
            "run_ts",
            lit(self.run_no).alias("run_no"),
        )


def read_watermarks(
    spark: SparkSession, folder: str, destination: str = TABLE
) -> DataFrame:
    """Read a destination's watermarks from an output folder. Those seeded from the configs have null run columns."""
    return read_table(spark, _watermarks_path(folder, destination), WATERMARKS_SCHEMA)


def get_configured_watermarks(run: CloseRun, requests: DataFrame) -> DataFrame:
    """Return the initial watermarks defined in the requests' configs, which seed every destination."""
    watermarks = run.books.extract_configs.join(
        requests, "config_id", "left_semi"
    ).select("config_id", inline("marks"))
    return watermarks.withColumnsRenamed(
        {"fiscal_year": "fiscalyear", "last_extract_date": "high_mark"}
    ).dropna()


def get_latest_watermarks(watermarks: DataFrame) -> DataFrame:
    """Return the maximum watermark per ``WATERMARK_KEY`` as ``mark``."""
    return watermarks.groupBy(*WATERMARK_KEY).agg(F.max("high_mark").alias("mark"))


def open_window(run: CloseRun, extract: Extract, destination: str) -> JournalWindow:
    """Compute each journal request's window: from its stored watermark, if incremental, to its latest posting.

    Text and JSON files are named after ``run_ts``. A rerun overwrites such a file, so it re-extracts everything between
    the runs before and after that timestamp. API delivery also skips lines that are already in queued payloads.
    """
    inputs = run.inputs(extract)
    path = _watermarks_path(run.folder, destination)
    run_no = 1
    if has_data(run.spark, path):
        run_no += (
            read_watermarks(run.spark, run.folder, destination)
            .agg(coalesce_zero(F.max("run_no")))
            .first()[0]
        )
    if extract.incremental:
        append_new_rows(
            get_configured_watermarks(run, inputs.requests),
            path,
            [*WATERMARK_KEY, "high_mark"],
        )
        watermarks = read_watermarks(run.spark, run.folder, destination)
        if destination == API:
            watermarks = watermarks.unionByName(
                _read_queued_watermarks(run.spark, run.folder).drop("window_id")
            )
        inputs = _prune_inputs_by_watermarks(
            inputs,
            _with_watermark_bounds(
                inputs.requests, watermarks, destination in (TEXT, JSON)
            ),
        )
        requests = compute_high_water_marks(inputs, between_marks=True)
        windows = requests.withColumn(
            "low_mark", coalesce("low_mark", initial_watermark())
        )
    else:
        windows = compute_high_water_marks(inputs).withColumn(
            "low_mark", initial_watermark()
        )
    return JournalWindow(
        replace(inputs, requests=stage(windows, "journal-windows")),
        run.folder,
        destination,
        run_no,
    )


def _prune_inputs_by_watermarks(
    inputs: ExtractInputs, bounded_requests: DataFrame
) -> ExtractInputs:
    """Return inputs for the bounded requests. If all have a low watermark, prune journals posted before the earliest."""
    min_watermark = when(
        count("low_mark") == count("*"), F.min("low_mark").cast("string")
    )
    requests, metrics = stage_with_metrics(
        bounded_requests, "journal-bounds", earliest=min_watermark
    )
    if metrics["earliest"] is None:
        return replace(inputs, requests=requests)
    posted_date_filter = col("posted_date") >= lit(metrics["earliest"]).cast(
        "timestamp_ntz"
    )
    return replace(
        inputs,
        requests=requests,
        books=prune_books_by_journals(inputs.books, posted_date_filter),
    )


def _with_watermark_bounds(
    requests: DataFrame, watermarks: DataFrame, overwrite_on_rerun: bool
) -> DataFrame:
    """Add the ``low_mark`` and ``high_mark`` read bounds for each incremental request. Null means unbounded."""
    bound_by_run_ts = lit(overwrite_on_rerun)
    current_run_ts = col("now")
    is_prior_run = (
        ~bound_by_run_ts | col("run_ts").isNull() | (col("run_ts") < current_run_ts)
    )
    is_later_run = bound_by_run_ts & (col("run_ts") > current_run_ts)
    incremental_requests = requests.where(is_flag_set("incremental_flag")).select(
        *WATERMARK_KEY, col("run_ts").alias("now")
    )
    bounds = (
        watermarks.join(incremental_requests, WATERMARK_KEY)
        .groupBy("config_id")
        .agg(
            F.max(when(is_prior_run, col("high_mark"))).alias("low_mark"),
            F.min(when(is_later_run, col("low_mark"))).alias("high_mark"),
        )
    )
    return requests.join(bounds, "config_id", "left")


def _watermarks_path(folder: str, destination: str) -> str:
    return f"{folder}/marks/destination={destination}"


def _read_queued_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(
        spark, f"{folder}/queued/marks", f"{WATERMARKS_SCHEMA}, window_id string"
    )


def _append_atomically(watermarks: DataFrame, path: str) -> None:
    """Append one row per request in a single file, so that the write is atomic."""
    watermarks.repartition(1).write.mode("append").parquet(path)
