"""Run lifecycle for a set of configs: validation, account scope resolution and outcome logging."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    current_user,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from closebook.extracts.common import Extract, ExtractInputs
from closebook.functions.dates import date_of
from closebook.functions.money import coalesce_zero
from closebook.operators.pruning import prune_books_by_periods
from closebook.operators.requests import RATE_TYPE, resolve_requests
from closebook.operators.scope import match_rules, get_scoped_accounts
from closebook.operators.skew import hint_merge_join
from closebook.plans.destinations import FILE_OUTPUTS, TABLE, published_destination
from closebook.sinks.tables import (
    partition_path,
    read_partitions,
    read_table,
    replace_partitions,
)
from closebook.sources.books import Books, Source, open_books
from closebook.workspace import (
    resolve_output_folder,
    run_concurrently,
    stage,
    stage_with_metrics,
    list_subfolders,
)

logger = logging.getLogger(__name__)

SCOPE_TABLE = "account_scope"
STATUS_STARTED = "started"
RUN_LOG_SCHEMA = (
    "run_no int, config_id bigint, config_code string, config_type string, output_type string, job string, "
    "extract string, destination string, status string, error_code string, record_count bigint, output_name string, "
    "file_name string, output_location string, user_name string, run_date date, run_ts timestamp_ntz"
)


@dataclass(frozen=True)
class CloseRun:
    """A validated set of requests and the context shared by their extracts. Created by ``start_run``.

    ``kinds`` holds the (config type, output type) pairs of the valid requests and is used to skip unrequested work.
    If ``publishes`` is true, each config is routed by its output type; otherwise the output is stored as tables.
    """

    books: Books
    folder: str
    number: int
    job: str | None
    publishes: bool
    requests: DataFrame
    matches: DataFrame | None
    accounts: DataFrame | None
    kinds: frozenset[tuple[str, str | None]]

    @property
    def spark(self) -> SparkSession:
        """The Spark session for this run."""
        return self.books.spark

    @property
    def valid_requests(self) -> DataFrame:
        """The requests that have no error code."""
        return self.requests.where(col("error_code").isNull())

    def path(self, *parts: str) -> str:
        """Build a path under the run's output folder."""
        return "/".join((self.folder, *parts))

    def only(self, condition: Column) -> CloseRun:
        """Return a copy of this run with its requests filtered by ``condition``."""
        return replace(self, requests=self.requests.where(condition))

    def requiring(self, condition: Column, error_code: str) -> CloseRun:
        """Return a copy of this run in which valid requests that do not meet ``condition`` fail with ``error_code``."""
        updated_error_code = coalesce(
            "error_code", when(~condition.eqNullSafe(True), error_code)
        )
        return replace(
            self, requests=self.requests.withColumn("error_code", updated_error_code)
        )

    def asks_for(self, extract: Extract, *output_types: str) -> bool:
        """Return whether any valid request matches the extract's type and, if given, one of ``output_types``."""
        requested_types = {
            output_type
            for config_type, output_type in self.kinds
            if config_type == extract.config_type
        }
        return bool(
            requested_types.intersection(output_types)
            if output_types
            else requested_types
        )

    def inputs(self, extract: Extract) -> ExtractInputs:
        """Build the extract's inputs from this run's valid requests of its type."""
        requests = self.valid_requests.where(col("config_type") == extract.config_type)
        return ExtractInputs(self.books, requests, self.accounts)

    def store_scope(self) -> None:
        """Overwrite the stored account scope of every valid request."""
        valid_ids = self.valid_requests.select("config_id")
        replace_partitions(
            self.matches.join(valid_ids, "config_id", "semi"),
            self.path(SCOPE_TABLE),
            ["config_id"],
            valid_ids,
        )

    def log_start(self, extracts: Sequence[Extract]) -> None:
        """Log valid requests as started and invalid ones as errors, before any output is modified.

        From this point their earlier output no longer counts as complete, even if the run crashes without logging again.
        """
        self._log(self.requests, extracts, STATUS_STARTED)

    def log_idle(self, extracts: Sequence[Extract]) -> None:
        """Log the valid requests as successful with no records, for when there is nothing to process."""
        self._log(self.valid_requests, extracts)

    def log_outcome(
        self,
        extract: Extract,
        counts: DataFrame,
        output_name: Column,
        overflowed_ids: Sequence[int] = (),
        error: Column | None = None,
    ) -> None:
        """Log the final status of the valid requests of the extract's type.

        ``counts`` holds the row ``count`` per ``config_id``, plus any columns that the ``error`` expression references.
        An empty result is a success, except for exchange rates.
        """
        if overflowed_ids:
            logger.warning(
                "The amounts of configs %s do not fit their columns.",
                sorted(overflowed_ids),
            )
        error_code = coalesce(
            when(col("config_id").isin(*overflowed_ids), "AMOUNT_OVERFLOW"),
            lit(error),
            when((col("config_type") == RATE_TYPE) & col("count").isNull(), "NO_DATA"),
        )
        requests = (
            self.inputs(extract)
            .requests.join(counts, "config_id", "left")
            .withColumn("error_code", error_code)
        )
        self._log(
            requests,
            [extract],
            record_count=coalesce_zero("count"),
            output_name=output_name,
        )

    @contextmanager
    def logging_failure(self, extract: Extract) -> Iterator[None]:
        """If the block raises, log the valid requests of the extract's type as failed and re-raise."""
        try:
            yield
        except Exception:
            self._log(
                self.inputs(extract).requests.withColumn(
                    "error_code", lit("EXTRACT_FAILED")
                ),
                [extract],
            )
            raise

    def summary(self) -> DataFrame:
        """Return the run log entries for this run."""
        return read_run_log(self.spark, self.folder, self.number)

    def _log(
        self,
        requests: DataFrame,
        extracts: Sequence[Extract],
        status: str = "ok",
        record_count: Column | int = 0,
        output_name: Column | None = None,
    ) -> None:
        extract_names = (
            when(col("config_type") == extract.config_type, extract.name)
            for extract in extracts
        )
        count_col = lit(record_count).cast("bigint")
        name_col = lit(output_name).cast("string")
        is_file = lit(self.publishes) & col("output_type").isin(*FILE_OUTPUTS)
        location = (
            col("output_location")
            if "output_location" in requests.columns
            else lit(None).cast("string")
        )
        entries = requests.select(
            "config_id",
            "config_code",
            "config_type",
            "output_type",
            "error_code",
            "run_ts",
            lit(self.job).cast("string").alias("job"),
            coalesce(*extract_names, lit(None).cast("string")).alias("extract"),
            (published_destination() if self.publishes else lit(TABLE)).alias(
                "destination"
            ),
            when(col("error_code").isNull(), status).otherwise("error").alias("status"),
            count_col.alias("record_count"),
            name_col.alias("output_name"),
            when(is_file & (count_col > 0), name_col).alias("file_name"),
            location.alias("output_location"),
            current_user().alias("user_name"),
            date_of("run_ts").alias("run_date"),
        )
        entries.write.parquet(
            self.path("run_log", f"run_no={self.number}", f"entry=e{uuid.uuid4().hex}")
        )


def start_run(
    spark: SparkSession,
    source: Source,
    output: str | None,
    *extracts: Extract,
    job: str | None = None,
    where: Column | None = None,
    publishes: bool = False,
    keeps_scope: bool = False,
) -> CloseRun:
    """Validate the configs that match ``where`` and the extracts' types (all types if none are given).

    Writes no output. ``job`` names the run in the log. ``keeps_scope`` stages rule matches for ``store_scope`` to reuse.
    """
    books = open_books(spark, source)
    folder = resolve_output_folder(spark, output)
    config_types = sorted({extract.config_type for extract in extracts})
    configs = (
        books.extract_configs.where(col("config_type").isin(*config_types))
        if config_types
        else books.extract_configs
    )
    if where is not None:
        configs = configs.where(where)

    run_args = (folder, _get_next_run_number(spark, folder), job, publishes)
    if config_types == [RATE_TYPE]:
        # Exchange rates need no ledger, period or account, so there is nothing to validate.
        requests = configs.withColumn("error_code", lit(None).cast("string"))
        kinds = requests.agg(_collect_valid_values(_request_kind())).first()[0]
        return CloseRun(
            books, *run_args, requests, None, None, frozenset(map(tuple, kinds))
        )

    def resolve_account_scope() -> tuple[DataFrame, DataFrame]:
        matches = match_rules(books.accounts, configs)
        matches = stage(matches, "rule-matches") if keeps_scope else matches
        return matches, hint_merge_join(
            stage(get_scoped_accounts(books.accounts, matches), "scoped-accounts")
        )

    (requests, metrics), scope = run_concurrently(
        spark, lambda: _validate_configs(books, configs), resolve_account_scope
    )
    pruned_books = prune_books_by_periods(
        books, metrics["ledger_ids"], metrics["period_names"]
    ).with_tables(extract_configs=configs)
    return CloseRun(
        pruned_books,
        *run_args,
        requests,
        *scope,
        frozenset(map(tuple, metrics["kinds"])),
    )


def read_run_log(
    spark: SparkSession, folder: str, run_no: int | None = None
) -> DataFrame:
    """Read the run log as one row per run and config. The status is ``ok``, ``error``, or ``started`` if unfinished."""
    path = f"{folder}/run_log"
    if run_no is None:
        entries = read_table(spark, path, RUN_LOG_SCHEMA)
    else:
        entries = read_partitions(
            spark, path, [partition_path(path, "run_no", run_no)], RUN_LOG_SCHEMA
        )
    final_entry = max_by(
        struct(*entries.drop("entry").columns), col("status") != STATUS_STARTED
    )
    return (
        entries.groupBy("run_no", "config_id")
        .agg(final_entry.alias("final"))
        .select("final.*")
    )


def _validate_configs(
    books: Books, configs: DataFrame
) -> tuple[DataFrame, dict[str, Any]]:
    """Resolve and stage the requests, and return them with metrics. The ledger setup bounds the collected sets."""
    requests, metrics = stage_with_metrics(
        resolve_requests(configs, books.ledgers, books.daily_rates),
        "requests",
        invalid=count("error_code"),
        error_codes=sort_array(collect_set("error_code")),
        kinds=_collect_valid_values(_request_kind()),
        ledger_ids=_collect_valid_values(col("ledger_id")),
        period_names=_collect_valid_values(col("period_name")),
    )
    if metrics["invalid"]:
        logger.warning(
            "%d configs cannot run: %s",
            metrics["invalid"],
            ", ".join(metrics["error_codes"]),
        )
    return requests, metrics


def _request_kind() -> Column:
    return array("config_type", "output_type")


def _collect_valid_values(value: Column) -> Column:
    return sort_array(collect_set(when(col("error_code").isNull(), value)))


def _get_next_run_number(spark: SparkSession, folder: str) -> int:
    run_paths = list_subfolders(spark, f"{folder}/run_log", "run_no=")
    return 1 + max((int(path.rpartition("=")[2]) for path in run_paths), default=0)
