"""Aging analysis of unpaid invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, datediff, lit, when

from closebook.extracts.payables import get_open_items
from closebook.functions.dates import date_of
from closebook.functions.money import total
from closebook.sources.books import Source, open_books


def ap_open_item_aging(
    spark: SparkSession, source: Source, as_of: str = "2024-12-31"
) -> DataFrame:
    """Bucket open payables by age in days on ``as_of``, per ledger, liability account and currency."""
    age_days = datediff(date_of(lit(as_of)), date_of("gl_date"))
    bucket = (
        when(age_days.isNull(), "undated")
        .when(age_days < 0, "future")
        .when(age_days <= 30, "0-30")
        .when(age_days <= 60, "31-60")
        .when(age_days <= 90, "61-90")
        .otherwise("over 90")
    )
    return (
        get_open_items(open_books(spark, source).ap_records)
        .groupBy(
            "ledger_id",
            "code_combination_id",
            "trx_currency_code",
            bucket.alias("bucket"),
        )
        .agg(
            count("*").alias("item_count"),
            count_distinct("party_id").alias("supplier_count"),
            total("local").alias("local_amount"),
            total("entered").alias("entered_amount"),
        )
    )
