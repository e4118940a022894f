"""Publish the whole close in one run, routing each config's extract to its file, report, JSON file or receiver."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    get,
    lit,
    size,
    split,
    substring_index,
    when,
)

from closebook.extracts.common import Extract
from closebook.functions.money import CENT_TOTAL_TYPE, coalesce_zero, total
from closebook.functions.text import parse_amount
from closebook.operators.requests import RATE_TYPE
from closebook.plans.close import STANDARD_EXTRACTS, build_config_filter
from closebook.plans.destinations import (
    API,
    API_OUTPUT,
    FILE_OUTPUTS,
    JSON,
    JSON_OUTPUT,
    TEXT_OUTPUTS,
    published_channels,
    published_destination,
)
from closebook.plans.publishing import (
    DEFAULT_ATTEMPTS,
    deliver,
    publish_payloads,
    publish_text,
)
from closebook.plans.run import CloseRun, start_run
from closebook.sinks.locations import Locations
from closebook.sinks.outbox import Sender, is_accepted
from closebook.sinks.payloads import (
    PayloadSettings,
    decode_payloads,
    explode_payload_rows,
)
from closebook.sinks.tables import empty_table
from closebook.sinks.text_files import MONEY_LABELS
from closebook.sources.books import Books, Source, open_books
from closebook.workspace import scratch_scope, run_concurrently, stage

_CHANNEL_KEY = ["config_id", "channel"]
_PUBLISHED_TOTALS_SCHEMA = (
    f"config_id bigint, channel string, arrived bigint, local_total {CENT_TOTAL_TYPE}"
)
_CLASS_FLAGS = ("class_rm_leadzero", "class_rm_special_char")


def publish_close(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: PayloadSettings = PayloadSettings(),
    sender: Sender | None = None,
    extracts: Sequence[Extract] = STANDARD_EXTRACTS,
    config_id: int | None = None,
) -> DataFrame:
    """Publish the extracts of one or all configs according to their output types, and summarise the results.

    Text and JSON files are written to the config's location in ``config_outputs``, under ``output``. A location missing
    from ``output_directories`` fails with ``NO_DIR``. A failed config publishes no rows, and one with an unknown output
    type publishes nothing. Returns one row per config and channel, with the count and total read back from the files,
    the reports and the payloads that the receiver accepted. The summary is also stored in ``publications``.
    """
    with scratch_scope(spark):
        books = _with_output_settings(open_books(spark, source))
        config_filter = build_config_filter(config_id)
        run = start_run(
            spark,
            books,
            output,
            job="publish_close",
            where=config_filter,
            publishes=True,
            keeps_scope=True,
        )
        if sender is None and any(
            run.asks_for(extract, API_OUTPUT) for extract in extracts
        ):
            raise ValueError("Some configs ask for delivery, but no sender was given.")
        needs_folder = col("output_type").isin(*FILE_OUTPUTS).eqNullSafe(True)
        run = _fail_requests_without_rates(
            run.requiring(~needs_folder | col("registered"), "NO_DIR"), extracts
        )
        run.log_start(extracts)
        publishers = {
            TEXT_OUTPUTS: _publish_text,
            (JSON_OUTPUT,): partial(_publish_json, settings),
            (API_OUTPUT,): partial(_publish_to_api, settings, sender),
        }
        tasks = [
            partial(
                publisher, run.only(col("output_type").isin(*output_types)), extract
            )
            for extract in extracts
            for output_types, publisher in publishers.items()
            if run.asks_for(extract, *output_types)
        ]
        log_unrouted = partial(
            run.only(published_destination().isNull()).log_idle, extracts
        )
        _, _, *published_totals = run_concurrently(
            spark, log_unrouted, run.store_scope, *tasks
        )
        return _store_summary(
            run,
            reduce(
                DataFrame.unionByName,
                published_totals,
                empty_table(spark, _PUBLISHED_TOTALS_SCHEMA),
            ),
        )


def _with_output_settings(books: Books) -> Books:
    """Add each config's ``output_location``, whether that location is ``registered``, and its asset class flags."""
    path = col("directory_path")
    safe_dirs = books.output_directories.where(~path.rlike(r"(^|/)\.\.(/|$)"))
    registered_dirs = safe_dirs.select(
        path.alias("output_location"), lit(True).alias("registered")
    ).distinct()
    outputs = books.config_outputs.withColumnsRenamed(
        {name: f"output_{name}" for name in _CLASS_FLAGS}
    )
    configs = books.extract_configs.join(outputs, "config_id", "left").join(
        registered_dirs, "output_location", "left"
    )
    flags = {name: coalesce(f"output_{name}", name) for name in _CLASS_FLAGS}
    return books.with_tables(
        extract_configs=stage(configs.withColumns(flags), "configs")
    )


def _fail_requests_without_rates(
    run: CloseRun, extracts: Sequence[Extract]
) -> CloseRun:
    """Fail exchange-rate requests that have no rows with ``NO_DATA``, before any of their output is written."""
    for extract in extracts:
        if extract.config_type == RATE_TYPE and run.asks_for(extract):
            ids_with_rates = (
                extract.rows(run.inputs(extract))
                .agg(collect_set("config_id"))
                .first()[0]
            )
            run = run.requiring(
                (col("config_type") != RATE_TYPE)
                | col("config_id").isin(*ids_with_rates),
                "NO_DATA",
            )
    return run


def _get_output_locations(run: CloseRun, extract: Extract) -> Locations:
    """Map each output folder to its config IDs. Collects at most one row per registered folder in use."""
    requests = run.inputs(extract).requests.where(
        col("output_type").isin(*FILE_OUTPUTS)
    )
    configs_by_location = requests.groupBy(btrim("output_location", lit("/"))).agg(
        collect_list("config_id")
    )
    return {
        run.path(location): config_ids
        for location, config_ids in configs_by_location.collect()
    }


def _publish_text(run: CloseRun, extract: Extract) -> DataFrame:
    lines = publish_text(run, extract, _get_output_locations(run, extract))
    fields = split("line", "\t")
    headers = (
        lines.where(col("line_kind") == "header")
        .groupBy(*_CHANNEL_KEY)
        .agg(F.max(fields).alias("labels"))
    )
    data_lines = lines.where(col("line_kind") == "data").withColumn("fields", fields)
    return _compute_published_totals(
        data_lines.join(stage(headers, "headers"), _CHANNEL_KEY)
    )


def _publish_json(
    settings: PayloadSettings, run: CloseRun, extract: Extract
) -> DataFrame:
    decoded_payloads = publish_payloads(
        run, extract, settings, _get_output_locations(run, extract)
    )
    return _compute_published_totals(
        explode_payload_rows(decoded_payloads).withColumn("channel", lit(JSON))
    )


def _publish_to_api(
    settings: PayloadSettings, sender: Sender, run: CloseRun, extract: Extract
) -> DataFrame:
    accepted_payloads = deliver(run, extract, sender, settings, DEFAULT_ATTEMPTS).where(
        is_accepted()
    )
    decoded_payloads = decode_payloads(
        accepted_payloads.select("config_id", "body"), settings
    )
    return _compute_published_totals(
        explode_payload_rows(decoded_payloads).withColumn("channel", lit(API))
    )


def _compute_published_totals(rows: DataFrame) -> DataFrame:
    """Compute the row count and ledger-currency total per config and channel from ``labels`` and ``fields``.

    The money labels are matched as a contiguous sequence, since a configured column may share a name with any of them.
    """
    header = array_join("labels", "\t")
    money_offset = size(split(substring_index(header, MONEY_LABELS, 1), "\t")) - 1
    amount_field = get(
        "fields", money_offset + MONEY_LABELS.split("\t").index("ccy2amt")
    )
    local_total = total(
        when(header.contains(MONEY_LABELS), parse_amount(amount_field)), CENT_TOTAL_TYPE
    )
    return stage(
        rows.groupBy(*_CHANNEL_KEY).agg(
            count("*").alias("arrived"), local_total.alias("local_total")
        ),
        "arrivals",
    )


def _store_summary(run: CloseRun, published_totals: DataFrame) -> DataFrame:
    channels = run.summary().withColumn("channel", explode_outer(published_channels()))
    summary = channels.join(published_totals, _CHANNEL_KEY, "left").select(
        *_CHANNEL_KEY,
        "status",
        "error_code",
        when(col("channel").isin("file", JSON), col("file_name")).alias("file_name"),
        coalesce_zero("arrived").alias("record_count"),
        coalesce_zero("local_total").cast(CENT_TOTAL_TYPE).alias("local_total"),
        "run_date",
        "output_location",
        "user_name",
    )
    path = run.path("publications", f"run_no={run.number}")
    summary.write.parquet(path)
    return (
        run.spark.read.schema(summary.schema)
        .parquet(path)
        .drop("output_location", "user_name")
    )
