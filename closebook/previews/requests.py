"""Previews of the periods, rates, dates and rules that stored configs resolve to."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    format_string,
    lit,
    sequence,
    size,
    transform,
)

from closebook.functions.dates import effective_date, format_date_by_mask
from closebook.functions.text import or_empty
from closebook.operators.periods import with_periods
from closebook.operators.requests import (
    LEDGER_TYPES,
    RATE_TYPE,
    check_payables_readiness,
    resolve_requests,
)
from closebook.sources.books import Source, open_books
from closebook.sources.schemas import SEGMENT_COLUMNS

_PERIOD_COLUMNS = ("period_name", "fiscalyear", "period", "periodenddate")


def resolve_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each ledger config's fiscal period from its period name or cutoff, with an error code on failure."""
    books = open_books(spark, source)
    configs = books.extract_configs.where(col("config_type").isin(*LEDGER_TYPES))
    return with_periods(configs, books.ledgers).select(
        "config_id", *_PERIOD_COLUMNS, "error_code"
    )


def validate_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ledger config's period, currencies and period-end rate, or its first validation error."""
    books = open_books(spark, source)
    configs = books.extract_configs.where(col("config_type").isin(*LEDGER_TYPES))
    return resolve_requests(configs, books.ledgers, books.daily_rates).select(
        "config_id",
        "config_type",
        col("ledger_id").alias("ledger"),
        *_PERIOD_COLUMNS,
        "ccy1",
        "ccy2",
        col("rate").cast("double"),
        "error_code",
    )


def get_fx_effective_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each exchange-rate config's effective date, both as a date and formatted with its date mask."""
    configs = open_books(spark, source).extract_configs.where(
        col("config_type") == RATE_TYPE
    )
    return configs.withColumn("effective_date", effective_date()).select(
        "config_id",
        "effective_date",
        format_date_by_mask("effective_date", "date_mask").alias("date_text"),
    )


def summarize_rules(spark: SparkSession, source: Source) -> DataFrame:
    """List the rules per config and segment as ``name(from-to-exclude)``, in order and joined by carriage returns."""

    def format_rule(rule: Column) -> Column:
        def get_segment_field(suffix: str) -> Column:
            return array(*(rule[f"{segment}_{suffix}"] for segment in SEGMENT_COLUMNS))[
                col("segment_no") - 1
            ]

        parts = (
            rule.rule_name,
            get_segment_field("from"),
            get_segment_field("to"),
            get_segment_field("exclude"),
        )
        return format_string("%s(%s-%s-%s)", *map(or_empty, parts))

    return (
        open_books(spark, source)
        .extract_configs.where(size("rules") > 0)
        .withColumn("segment_no", explode(sequence(lit(1), lit(len(SEGMENT_COLUMNS)))))
        .select(
            "config_id",
            "segment_no",
            size("rules").alias("rule_count"),
            array_join(transform("rules", format_rule), "\r").alias("summary"),
        )
    )


def check_payables_definitions(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each ledger has the single trial-balance definition and journal source required for open payables."""
    return check_payables_readiness(open_books(spark, source).ledgers)
