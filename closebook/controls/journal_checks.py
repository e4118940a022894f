"""Journal checks: unbalanced journals, duplicates, late arrivals, reversals and open invoice references."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, trim, upper, when

from closebook.functions.dates import date_of, seconds_between
from closebook.functions.filters import is_actual, is_posted
from closebook.functions.money import (
    accounted_amount,
    entered_amount,
    coalesce_zero,
    total,
)
from closebook.operators.graphs import find_chain_roots
from closebook.operators.journals import get_posted_actual_lines
from closebook.operators.multisets import find_equal_multisets
from closebook.sources.books import Books, Source, open_books
from closebook.workspace import stage

_JOURNAL_KEY = ("je_header_id", "ledger_id", "period_name")


def unbalanced_journals(spark: SparkSession, source: Source) -> DataFrame:
    """Return journals that have no lines, or whose debits and credits differ in the ledger or journal currency."""
    books = open_books(spark, source)
    aggregations = {
        "line_count": count("*"),
        "accounted_difference": total(accounted_amount()),
        "entered_difference": total(entered_amount()),
    }
    line_totals = books.journal_lines.groupBy("je_header_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    problem = (
        when(col("line_count").isNull(), "no_lines")
        .when(col("accounted_difference") != 0, "accounted")
        .when(col("entered_difference") != 0, "entered")
    )
    return (
        books.journal_headers.join(line_totals, "je_header_id", "left")
        .select(
            *_JOURNAL_KEY,
            "batch_name",
            *(coalesce_zero(name).alias(name) for name in aggregations),
            problem.alias("problem"),
        )
        .where(col("problem").isNotNull())
    )


def duplicate_journals(spark: SparkSession, source: Source) -> DataFrame:
    """Return actual journals with identical accounts and amounts within a ledger, period and currency.

    Lines are compared as multisets: order, descriptions and zero-amount lines are ignored, but the number of
    occurrences of each line must match. Reversals are excluded.
    """
    books = open_books(spark, source)
    original_headers = books.journal_headers.where(
        is_actual() & col("reversed_je_header_id").isNull()
    )
    amount = col("amount")
    lines = books.journal_lines.withColumn("amount", accounted_amount()).where(
        amount != 0
    )
    duplicates = find_equal_multisets(
        original_headers.select(*_JOURNAL_KEY, "currency_code"),
        lines,
        "je_header_id",
        ["code_combination_id", "amount"],
        debit=total(when(amount > 0, amount)),
    )
    return duplicates.select(
        *_JOURNAL_KEY,
        col("first_owner").alias("first_header_id"),
        "group_size",
        col("row_count").alias("line_count"),
        "debit",
    )


def late_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Return late-arriving journals, whose posting time is at or before their ledger and period's watermark at arrival.

    An incremental run can miss these permanently. The watermark is a running maximum computed in two stages, within
    each day and across days, so a window partition has at most one row per second of a day or per calendar day.
    """
    books = open_books(spark, source)
    period_key = ["ledger_id", "period_name"]
    arrival_column = "last_update_date"
    posted_headers = books.journal_headers.where(col("posted_date").isNotNull()).select(
        *_JOURNAL_KEY, "posted_date", arrival_column
    )
    journals = stage(
        posted_headers.join(_aggregate_posted_totals(books), "je_header_id"),
        "posted-journals",
    )
    max_by_arrival = journals.groupBy(*period_key, arrival_column).agg(
        F.max("posted_date").alias("latest")
    )
    max_by_arrival = max_by_arrival.withColumn("day", date_of(arrival_column))
    max_by_day = max_by_arrival.groupBy(*period_key, "day").agg(
        F.max("latest").alias("latest")
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_days_max = F.max("latest").over(
        preceding_window.partitionBy(*period_key).orderBy("day")
    )
    intraday_max = F.max("latest").over(
        preceding_window.partitionBy(*period_key, "day").orderBy(arrival_column)
    )
    watermarks = max_by_arrival.join(
        max_by_day.select(*period_key, "day", prior_days_max.alias("carried")),
        [*period_key, "day"],
    ).select(
        *period_key,
        arrival_column,
        greatest("carried", intraday_max).alias("mark_at_arrival"),
    )
    return (
        journals.join(watermarks, [*period_key, arrival_column])
        .where(col("posted_date") <= col("mark_at_arrival"))
        .select(
            *_JOURNAL_KEY,
            "posted_date",
            "mark_at_arrival",
            seconds_between("posted_date", "mark_at_arrival").alias("seconds_behind"),
            "line_count",
            "debit",
        )
    )


def missing_accrual_reversals(spark: SparkSession, source: Source) -> DataFrame:
    """Return posted accruals that were never reversed, reversed more than once, or reversed in the wrong period."""
    books = open_books(spark, source)
    posted_headers = books.journal_headers.where(col("posted_date").isNotNull())
    reversals = (
        posted_headers.where(col("reversed_je_header_id").isNotNull())
        .groupBy(col("reversed_je_header_id").alias("je_header_id"))
        .agg(
            count("*").alias("reversal_count"),
            F.min("period_name").alias("reversed_in"),
        )
    )
    problem = (
        when(col("reversal_count").isNull(), "not_reversed")
        .when(col("reversal_count") > 1, "reversed_twice")
        .when(col("reversed_in") != col("due_period"), "wrong_period")
    )
    return (
        posted_headers.withColumnRenamed("accrual_rev_period_name", "due_period")
        .where(is_actual() & col("due_period").isNotNull())
        .join(reversals, "je_header_id", "left")
        .where(problem.isNotNull())
        .join(_aggregate_posted_totals(books), "je_header_id", "left")
        .select(
            *_JOURNAL_KEY,
            "due_period",
            coalesce_zero("reversal_count").alias("reversal_count"),
            problem.alias("problem"),
            coalesce_zero("debit").alias("debit"),
        )
    )


def reversal_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each reversal back to its original journal. An even number of reversals reinstates the original."""
    headers = open_books(spark, source).journal_headers
    nodes = headers.select("je_header_id", "reversed_je_header_id", "period_name").toDF(
        "node", "link", "label"
    )
    return find_chain_roots(nodes).select(
        col("node").alias("je_header_id"),
        col("root").alias("root_header_id"),
        col("root_label").alias("root_period_name"),
        "depth",
        col("status").alias("chain_status"),
        when(col("status") == "complete", col("depth") % 2 == 0).alias("reinstates"),
    )


def match_invoice_references(spark: SparkSession, source: Source) -> DataFrame:
    """Net posted debits and credits per account and invoice reference, ignoring case and surrounding spaces."""
    amount = col("amount")
    has_debit_and_credit = bool_or(amount > 0) & bool_or(amount < 0)
    return (
        get_posted_actual_lines(open_books(spark, source))
        .withColumn("reference", upper(trim("invoice_identifier")))
        .where(trim("invoice_identifier") != "")
        .groupBy("ledger_id", "code_combination_id", "reference")
        .agg(
            count("*").alias("line_count"),
            total(amount).alias("open_amount"),
            F.min("default_effective_date").alias("first_day"),
            F.max("default_effective_date").alias("last_day"),
            when(total(amount) == 0, "cleared")
            .when(has_debit_and_credit, "partial")
            .otherwise("open")
            .alias("match_status"),
        )
    )


def _aggregate_posted_totals(books: Books) -> DataFrame:
    lines_by_journal = books.journal_lines.where(is_posted()).groupBy("je_header_id")
    return lines_by_journal.agg(
        count("*").alias("line_count"), total("accounted_dr").alias("debit")
    )
