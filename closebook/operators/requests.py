"""Resolve stored configs into runnable requests, with an error code for those that fail validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    struct,
    when,
)

from closebook.functions.segments import visible_layout
from closebook.operators.accounts import get_ledger_setup
from closebook.operators.periods import with_periods
from closebook.operators.rates import with_asof_rate

# Request types that read one ledger and period, and the type that reads exchange rates only.
LEDGER_TYPES = ("GLBAL", "GLTRANS", "AP", "AR", "FA", "INV")
RATE_TYPE = "FX"


def resolve_requests(
    configs: DataFrame, ledgers: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return one row per config with its period, ledger setup, currencies, period-end ``rate`` and ``key_layout``.

    ``ccy1`` is the reporting currency and ``ccy2`` the ledger currency. ``error_code`` is the first failed check, in
    the order type, period, reporting currency, ledger currency, rate; it is null for a valid request.
    """
    requests = (
        with_periods(configs.drop("rules", "marks"), ledgers)
        .join(get_ledger_setup(ledgers), "ledger_id", "left")
        .withColumn("layout", visible_layout("layout"))
        .withColumnsRenamed(
            {
                "global_currency": "ccy1",
                "ledger_currency": "ccy2",
                "layout": "key_layout",
            }
        )
    )
    requests_with_rate = with_asof_rate(
        requests, rates, col("ccy2"), col("ccy1"), col("periodenddate")
    )
    ledger_error = coalesce(
        "error_code",
        when(col("ccy1").isNull(), "GLOBAL_CURRENCY_CODE_NOT_FOUND")
        .when(col("ccy2").isNull(), "LOCAL_CURRENCY_CODE_NOT_FOUND")
        .when(col("rate").isNull(), "CONVERSION_RATE_NOT_FOUND"),
    )
    config_type = col("config_type")
    error_code = when(config_type.isin(*LEDGER_TYPES), ledger_error).when(
        ~config_type.eqNullSafe(RATE_TYPE), "UNKNOWN_TYPE"
    )
    return (
        requests_with_rate.withColumn("error_code", error_code)
        .withColumn("rate", when(col("error_code").isNull(), col("rate")))
        .drop("tier", "rate_date")
    )


def check_payables_readiness(ledgers: DataFrame) -> DataFrame:
    """Check that each ledger has exactly one trial-balance definition and one source, as needed to list open payables.

    The journal source is shared by all ledgers: a name that appears as both a definition source and a subledger source.
    """
    definition_sources = ledgers.select(explode("definition_sources").alias("name"))
    subledger_sources = ledgers.select(explode("subledger_sources").alias("name"))
    sources = definition_sources.intersect(subledger_sources).agg(
        struct(count("name").alias("count"), F.min("name").alias("first"))
    )
    definition_count = coalesce(array_size("definition_codes"), lit(0))
    return (
        ledgers.withColumn("sources", sources.scalar())
        .select(
            "ledger_id",
            definition_count.alias("definition_count"),
            when(definition_count == 1, get("definition_codes", 0)).alias(
                "definition_code"
            ),
            col("sources.count").cast("int").alias("source_count"),
            when(col("sources.count") == 1, col("sources.first")).alias(
                "journal_source"
            ),
        )
        .withColumn(
            "ready",
            col("definition_code").isNotNull() & col("journal_source").isNotNull(),
        )
    )
