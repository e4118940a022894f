"""Exchange rate extract: a rate snapshot with inverse rates added so that each pair converts in both directions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, try_divide, when

from closebook.extracts.common import Extract, ExtractInputs
from closebook.extracts.layouts import TextLayout, field, text_field
from closebook.functions.dates import effective_date, format_date_by_mask
from closebook.functions.filters import has_currency_codes
from closebook.functions.text import format_amount
from closebook.operators.periods import collect_distinct_dates
from closebook.operators.rates import CURRENCY_PAIR_COLUMNS, get_latest_rates

# Rates are cast to the stored precision before inversion, and to the published precision for output.
STORED_RATE_TYPE = "decimal(19,8)"
PUBLISHED_RATE_TYPE = "decimal(20,5)"


def fx_rates(inputs: ExtractInputs, *, latest_within_type: bool = False) -> DataFrame:
    """Return each pair's latest rates of the requested type as of each request's effective date, plus missing inverses.

    By default the latest date is determined across all rate types, so a newer rate of another type excludes the pair;
    ``latest_within_type`` filters by type first. A request without a type matches the types whose name equals their
    code.
    """
    requests = inputs.requests.select(
        "config_id",
        "date_mask",
        effective_date().alias("as_of"),
        array("rate_type").alias("series"),
        col("type_id").alias("typeid"),
        col("custom_text").alias("customtext"),
    )
    as_of_dates = collect_distinct_dates(requests, "as_of")
    rates = inputs.books.daily_rates.where(has_currency_codes())
    if latest_within_type:
        latest_rates = get_latest_rates(
            _explode_rate_series(rates), as_of_dates, (*CURRENCY_PAIR_COLUMNS, "series")
        )
    else:
        latest_rates = _explode_rate_series(get_latest_rates(rates, as_of_dates))
    stored_rates = latest_rates.join(requests, ["as_of", "series"]).withColumn(
        "rate", col("conversion_rate").cast(STORED_RATE_TYPE)
    )
    rows = stored_rates.withColumn("inverse", lit(False)).unionByName(
        derive_missing_inverse_rates(stored_rates)
    )
    column_mapping = {
        "from_currency": "fromcurrency",
        "to_currency": "tocurrency",
        "conversion_date": "rate_date",
    }
    rows = rows.withColumns(
        {"date": col("as_of"), "exchangerate": col("rate").cast(PUBLISHED_RATE_TYPE)}
    )
    return rows.withColumnsRenamed(column_mapping)


def derive_missing_inverse_rates(stored_rates: DataFrame) -> DataFrame:
    """Invert each rate whose request lacks the reverse currency pair. Zero rates are skipped; null rates stay null."""
    inverse_rates = stored_rates.where(~col("rate").eqNullSafe(0)).withColumns(
        {
            "from_currency": col("to_currency"),
            "to_currency": col("from_currency"),
            "rate": F.abs(try_divide(lit(1), "rate")),
            "inverse": lit(True),
        }
    )
    return inverse_rates.join(
        stored_rates.select("config_id", *CURRENCY_PAIR_COLUMNS).distinct(),
        ["config_id", *CURRENCY_PAIR_COLUMNS],
        "left_anti",
    )


def _explode_rate_series(rates: DataFrame) -> DataFrame:
    """Explode each rate by ``series`` join key: ``[type name]``, plus ``[null]`` if the name equals the type code."""
    type_name = col("user_conversion_type")
    named_key = array(type_name)
    null_key = array(lit(None).cast("string"))
    series_keys = when(
        type_name == col("conversion_type"), array(named_key, null_key)
    ).otherwise(array(named_key))
    return rates.where(type_name.isNotNull()).withColumn("series", explode(series_keys))


def _build_layout() -> TextLayout:
    fields = [
        field("date", format_date_by_mask("date", "date_mask")),
        text_field("fromcurrency"),
        text_field("tocurrency"),
        field("exchangerate", format_amount("exchangerate", 10, 5)),
        text_field("typeid"),
        text_field("customtext", shown=col("custom_text").isNotNull()),
    ]
    sort_keys = ["inverse", "fromcurrency", "tocurrency", "exchangerate"]
    return TextLayout(
        "FXRATE", fields, sort_keys, header_when_empty=True, rows_repeat=True
    )


_RATE_COLUMNS = (
    "config_id",
    "date",
    "fromcurrency",
    "tocurrency",
    "exchangerate",
    "inverse",
)

FX_RATES = Extract(
    "FXRATE", "FX", fx_rates, (*_RATE_COLUMNS, "typeid", "customtext"), _build_layout
)
FX_RATES_WITHIN_TYPE = Extract(
    "FXRATE_within_type",
    "FX",
    partial(fx_rates, latest_within_type=True),
    (*_RATE_COLUMNS, "rate_date"),
    _build_layout,
)
