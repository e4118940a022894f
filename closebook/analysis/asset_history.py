"""Point-in-time asset cost at past period ends, derived from versioned asset book records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from closebook.functions.dates import date_of
from closebook.functions.filters import is_record_type
from closebook.functions.money import coalesce_zero, total
from closebook.operators.periods import get_ledger_periods
from closebook.sources.books import Source, open_books

_BOOK_KEY = ["ledger_id", "book_type_code"]
_OPEN_END_DATE = "9999-12-31"


def asset_cost_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active asset count, total cost and overlap count at period end, per ledger, period and book.

    When versions overlap, the latest is used, with ties broken by highest cost. Each asset is evaluated once per
    interval in which its versions do not change, and only the interval totals are joined to the period calendar.
    """
    books = open_books(spark, source)
    end_date = col("end_date")
    return (
        _split_overlapping_intervals(_spans(books.asset_records, books.ledgers))
        .groupBy(*_BOOK_KEY, "start", "stop")
        .agg(
            count("*").alias("assets"),
            F.sum("cost").alias("cost"),
            count_if("overlaps").alias("overlaps"),
        )
        .join(get_ledger_periods(books.ledgers), "ledger_id")
        .where((end_date >= col("start")) & (end_date < col("stop")))
        .groupBy("ledger_id", "period_name", "book_type_code")
        .agg(
            F.sum("assets").alias("asset_count"),
            total("cost").alias("total_cost"),
            F.sum("overlaps").alias("overlap_count"),
        )
    )


def _spans(asset_records: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Group each asset's versions by the half-open interval ``[start, stop)`` of period ends they cover.

    The number of intervals per asset is bounded by the calendar, regardless of how many versions the asset has.
    """

    def next_period_end(timestamp: Column) -> Column:
        candidate_ends = F.filter(
            "period_ends", lambda period_end: period_end >= date_of(timestamp)
        )
        return coalesce(array_min(candidate_ends), lit(_OPEN_END_DATE).cast("date"))

    version = struct("date_effective", coalesce_zero("original_cost").alias("cost"))
    return (
        asset_records.where(
            is_record_type("BOOK") & col("date_placed_in_service").isNotNull()
        )
        .join(
            ledgers.select("ledger_id", col("periods.end_date").alias("period_ends")),
            "ledger_id",
        )
        .groupBy(
            *_BOOK_KEY,
            "asset_id",
            next_period_end(greatest("date_effective", "date_placed_in_service")).alias(
                "start"
            ),
            next_period_end(col("date_ineffective")).alias("stop"),
        )
        .agg(F.max(version).alias("best"), count("*").alias("versions"))
    )


def _split_overlapping_intervals(spans: DataFrame) -> DataFrame:
    """Split each asset's spans into disjoint intervals, each with the cost of its latest active version."""
    start = col("start")
    return (
        spans.groupBy(*_BOOK_KEY, "asset_id")
        .agg(collect_list(struct("start", "stop", "best", "versions")).alias("spans"))
        .withColumn("cuts", sort_array(array_union("spans.start", "spans.stop")))
        .select(
            *_BOOK_KEY, "spans", "cuts", posexplode("cuts").alias("position", "start")
        )
        .withColumn(
            "live",
            F.filter("spans", lambda span: (span.start <= start) & (start < span.stop)),
        )
        .where(size("live") > 0)
        .select(
            *_BOOK_KEY,
            "start",
            get("cuts", col("position") + 1).alias("stop"),
            array_max("live.best").cost.alias("cost"),
            ((size("live") > 1) | (array_max("live.versions") > 1)).alias("overlaps"),
        )
    )
