"""Maintain the latest exchange rate per currency pair and rate type from a stream with late and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from closebook.functions.filters import has_currency_codes
from closebook.operators.rates import CURRENCY_PAIR_COLUMNS
from closebook.sinks.merged_table import MergedTable
from closebook.sinks.tables import read_table
from closebook.sources.schemas import DAILY_RATES, to_ddl
from closebook.streaming.feeds import create_stream_writer

_SERIES_KEY = (*CURRENCY_PAIR_COLUMNS, "conversion_type")
_QUOTE_COLUMNS = ("conversion_date", "user_conversion_type", "conversion_rate")


def get_current_rates_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the ``start_current_rates`` table: the latest valid rate per currency pair and rate type."""
    schema = to_ddl(
        {name: DAILY_RATES[name] for name in (*_SERIES_KEY, *_QUOTE_COLUMNS)}
    )
    return MergedTable(spark, f"{output}/current_rates/rates", schema, _SERIES_KEY)


def read_quarantined_rates(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows quarantined by ``start_current_rates``, with their batch number in the ``batch`` column."""
    return read_table(
        spark,
        f"{output}/current_rates/quarantine",
        f"{to_ddl(DAILY_RATES)}, batch bigint",
    )


def start_current_rates(
    rates: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest-dated rate per pair and type, quarantining invalid currency codes and non-positive rates."""
    folder = f"{output}/current_rates"
    table = get_current_rates_table(rates.sparkSession, output)
    is_valid = (has_currency_codes() & (col("conversion_rate") > 0)).eqNullSafe(True)

    def upsert(batch: DataFrame, batch_no: int) -> None:
        batch.where(~is_valid).write.mode("overwrite").parquet(
            f"{folder}/quarantine/batch={batch_no}"
        )
        table.merge(
            batch_no,
            _get_latest_quotes(batch.where(is_valid)),
            lambda stored, updates: _get_latest_quotes(stored.unionByName(updates)),
        )

    return create_stream_writer(rates, folder, interval).foreachBatch(upsert).start()


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    return (
        quotes.groupBy(*_SERIES_KEY)
        .agg(F.max(struct(*_QUOTE_COLUMNS)).alias("quote"))
        .select(*_SERIES_KEY, "quote.*")
    )
