"""Period-end balances per payables request, updated incrementally as entries arrive, including backdated ones."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebook.extracts.payables import AP_BALANCES, BALANCE_KEY, compute_entry_totals
from closebook.functions.filters import all_amounts_nonzero
from closebook.functions.money import round_to_cents, translate
from closebook.plans.loads import PAYABLES_BUCKETS
from closebook.plans.run import CloseRun
from closebook.sinks.merged_table import MergedTable
from closebook.streaming.feeds import create_stream_writer

_FOLDER = "APBALS_stream"
_SUM_COLUMNS = ("local", "entered", "entry_count")


def start_payables_balances(
    run: CloseRun,
    ap_records: DataFrame,
    interval: str | None = None,
    num_buckets: int = PAYABLES_BUCKETS,
) -> StreamingQuery:
    """Add each batch's entries, exactly once, to the stored unrounded sums per config, account and currency.

    The sums are bucketed by account, and a batch rewrites only the buckets that contain its accounts.
    """
    table = _get_sums_table(run, num_buckets)

    def merge_sums(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            stored.unionByName(updates)
            .groupBy(*BALANCE_KEY)
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )

    def upsert(batch: DataFrame, batch_no: int) -> None:
        inputs = replace(
            run.inputs(AP_BALANCES), books=run.books.with_tables(ap_records=batch)
        )
        table.merge(
            batch_no,
            compute_entry_totals(inputs).select(*BALANCE_KEY, *_SUM_COLUMNS),
            merge_sums,
        )

    return (
        create_stream_writer(ap_records, run.path(_FOLDER), interval)
        .foreachBatch(upsert)
        .start()
    )


def read_current_payables_balances(run: CloseRun) -> DataFrame:
    """Read the stored sums as balances. Rounding, currency translation and zero-balance filtering happen only here."""
    return (
        _get_sums_table(run)
        .read()
        .where(all_amounts_nonzero("local", "entered"))
        .join(run.inputs(AP_BALANCES).requests, "config_id")
        .select(
            "config_id",
            "code_combination_id",
            "periodenddate",
            "ccy1",
            translate("local", "rate").alias("ccy1amt"),
            "ccy2",
            round_to_cents("local").alias("ccy2amt"),
            "ccy3",
            round_to_cents("entered").alias("ccy3amt"),
            "entry_count",
        )
    )


def _get_sums_table(run: CloseRun, num_buckets: int = PAYABLES_BUCKETS) -> MergedTable:
    schema = (
        "config_id bigint, code_combination_id bigint, ccy3 string, local decimal(38,8), entered decimal(38,8), "
        "entry_count bigint"
    )
    return MergedTable(
        run.spark,
        run.path(_FOLDER, "sums"),
        schema,
        ["code_combination_id"],
        num_buckets,
    )
