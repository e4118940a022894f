"""Jobs that load and maintain tables: journals by ledger and period, closing balances, and running payables balances."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, lit, when

from closebook.analysis.trial_balance import closing_rates, company_balances
from closebook.extracts.payables import get_payables_entries
from closebook.functions.money import total
from closebook.operators.periods import get_ledger_periods
from closebook.operators.pruning import prune_books_by_journals
from closebook.sinks.merged_table import MergedTable
from closebook.sinks.tables import replace_and_read, replace_partitions
from closebook.sources.books import Books, Source, open_books
from closebook.sources.schemas import SEGMENT_COLUMNS
from closebook.workspace import resolve_output_folder, run_concurrently, stage

LEDGER_PERIOD_KEY = ["ledger_id", "period_name"]
LedgerPeriod = tuple[int, str]

PAYABLES_BUCKETS = 32

_PAYABLES_KEY = ["ledger_id", "code_combination_id", "trx_currency_code"]
_PAYABLES_SCHEMA = (
    "ledger_id bigint, code_combination_id bigint, trx_currency_code string, local_balance decimal(38,8), "
    "entered_balance decimal(38,8), entry_count bigint, last_gl_date timestamp_ntz, merge_action string, "
    "changed_by string"
)


def classify_journal_lines(books: Books) -> DataFrame:
    """Join each line to its header and account segments, and set ``outcome`` to ``loaded`` or the rejection reason."""
    calendars = books.ledgers.select(
        "ledger_id", col("periods.period_name").alias("period_names")
    )
    header_outcome = (
        when(col("period_names").isNull(), "no_ledger")
        .when(array_contains("period_names", col("period_name")), "loaded")
        .otherwise("no_period")
    )
    headers = books.journal_headers.join(calendars, "ledger_id", "left").withColumn(
        "outcome", header_outcome
    )
    accounts = books.accounts.select(
        "code_combination_id", *SEGMENT_COLUMNS, lit(True).alias("has_account")
    )
    outcome = col("outcome")
    line_outcome = (
        when(outcome.isNull(), "no_header")
        .when((outcome == "loaded") & col("has_account").isNull(), "no_account")
        .otherwise(outcome)
    )
    return (
        books.journal_lines.join(accounts, "code_combination_id", "left")
        .join(headers.drop("period_names"), "je_header_id", "left")
        .withColumn("outcome", line_outcome)
        .drop("has_account")
    )


def load_journal_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    only: LedgerPeriod | None = None,
) -> DataFrame:
    """Load raw journals into a table partitioned by ledger and period, and quarantine invalid lines.

    ``journals/store=loaded`` and ``journals/store=quarantine`` are written in one pass. Pass ``only`` to reload a
    single ledger and period. Returns line counts and totals per outcome, read back from both locations.
    """
    books = source if isinstance(source, Books) else Books.from_raw_files(spark, source)
    if only is not None:
        books = prune_books_by_journals(books, _is_selected(only))
        books = books.with_tables(
            journal_lines=books.journal_lines.join(
                books.journal_headers, "je_header_id", "semi"
            )
        )
    target_store = when(col("outcome") == "loaded", "loaded").otherwise("quarantine")
    lines = (
        classify_journal_lines(books)
        .withColumn("store", target_store)
        .where(_is_selected(only))
    )
    path = f"{resolve_output_folder(spark, output)}/journals"
    stored_lines = replace_and_read(
        lines,
        path,
        ["store", *LEDGER_PERIOD_KEY],
        _build_partition_selection(spark, only),
    )
    return stored_lines.groupBy(*LEDGER_PERIOD_KEY, "outcome").agg(
        count("*").alias("line_count"),
        total("accounted_dr").alias("debit"),
        total("accounted_cr").alias("credit"),
    )


def gl_balance_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    only: LedgerPeriod | None = None,
) -> DataFrame:
    """Backfill closing balances by company and natural account, for all ledger periods or the one given by ``only``.

    Ledger periods that have balances but no exchange rate to USD are listed in ``missing_rates``.
    """
    books = open_books(spark, source)
    folder = f"{resolve_output_folder(spark, output)}/company_balances"
    calendar = get_ledger_periods(books.ledgers).where(_is_selected(only))
    period_rates = stage(closing_rates(calendar, books.daily_rates), "closing-rates")
    balances = (
        company_balances(books, period_rates)
        .where(_is_selected(only))
        .drop("period_num")
    )
    periods_with_balances = (
        books.gl_balances.select(*LEDGER_PERIOD_KEY)
        .where(_is_selected(only))
        .distinct()
    )
    missing_rates = (
        period_rates.where(col("rate").isNull())
        .join(periods_with_balances, LEDGER_PERIOD_KEY)
        .drop("tier", "rate", "rate_date")
    )
    target_partitions = _build_partition_selection(spark, only)
    stored_balances, _ = run_concurrently(
        spark,
        lambda: replace_and_read(
            balances, f"{folder}/rows", LEDGER_PERIOD_KEY, target_partitions
        ),
        lambda: replace_partitions(
            missing_rates,
            f"{folder}/missing_rates",
            LEDGER_PERIOD_KEY,
            target_partitions,
        ),
    )
    return stored_balances


def read_payables_balances(spark: SparkSession, output: str) -> DataFrame:
    """Read the running payables balances per ledger, account and currency.

    ``merge_action`` shows whether the latest batch inserted a row, updated it or left it unchanged.
    """
    table = _get_payables_table(spark, output)
    version = table.version()
    merge_action = when(
        col("changed_by") == version.batch_id, col("merge_action")
    ).otherwise("unchanged")
    return (
        table.read(version).withColumn("merge_action", merge_action).drop("changed_by")
    )


def merge_payables_entries(
    ap_records: DataFrame,
    output: str,
    batch_id: str | int,
    buckets: int = PAYABLES_BUCKETS,
) -> bool:
    """Add a batch of payables records to the stored balances with an upsert that reads and rewrites only affected buckets.

    The merge is idempotent: a batch id that was already merged is a no-op and returns False.
    """
    deltas = get_payables_entries(ap_records).groupBy(*_PAYABLES_KEY)
    deltas = deltas.agg(
        total("local").alias("local_balance"),
        total("entered").alias("entered_balance"),
        count("*").alias("entry_count"),
        F.max("gl_date").alias("last_gl_date"),
        lit("inserted").alias("merge_action"),
        lit(str(batch_id)).alias("changed_by"),
    )

    def merge_balances(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        is_matched = count("*") == 2
        return (
            existing.unionByName(incoming)
            .groupBy(*_PAYABLES_KEY)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("local_balance", "entered_balance", "entry_count")
                ),
                F.max("last_gl_date").alias("last_gl_date"),
                when(is_matched, "updated")
                .otherwise(F.max("merge_action"))
                .alias("merge_action"),
                when(is_matched, str(batch_id))
                .otherwise(F.max("changed_by"))
                .alias("changed_by"),
            )
        )

    return _get_payables_table(ap_records.sparkSession, output, buckets).merge(
        batch_id, deltas, merge_balances
    )


def _get_payables_table(
    spark: SparkSession, output: str, buckets: int = PAYABLES_BUCKETS
) -> MergedTable:
    return MergedTable(
        spark, f"{output}/payables_balances", _PAYABLES_SCHEMA, _PAYABLES_KEY, buckets
    )


def _is_selected(only: LedgerPeriod | None) -> Column:
    if only is None:
        return lit(True)
    ledger_id, period_name = only
    return (col("ledger_id") == ledger_id) & (col("period_name") == period_name)


def _build_partition_selection(
    spark: SparkSession, only: LedgerPeriod | None
) -> DataFrame | None:
    return (
        None
        if only is None
        else spark.range(1).select(*map(lit, only)).toDF(*LEDGER_PERIOD_KEY)
    )
