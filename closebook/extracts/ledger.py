"""General ledger closing balance extracts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from closebook.extracts.common import (
    BALANCE_COLUMNS,
    NATURAL_ACCOUNT_SETUP_COLUMNS,
    Extract,
    ExtractInputs,
    with_output_columns,
)
from closebook.extracts.layouts import balance_layout
from closebook.functions.filters import is_actual, is_reportable_account
from closebook.functions.money import (
    ENTERED_SUFFIX,
    LOCAL_SUFFIX,
    strict_closing_balance,
)
from closebook.functions.segments import visible_segments
from closebook.operators.accounts import (
    filter_leaf_companies,
    with_description,
    with_natural_account,
)
from closebook.operators.scope import is_in_scope

_PERIOD_KEY = ["ledger_id", "period_year", "period_name"]


def gl_balances(inputs: ExtractInputs, *, leaf_only: bool = False) -> DataFrame:
    """Aggregate actual closing balances by request, visible segments, account description and currency.

    When the natural account is hidden, accounts are grouped together only if their descriptions match. A balance row
    with a null amount is excluded from the corresponding sum. For rows in the ledger currency, the stored entered
    amounts are totals across all currencies, so the ledger-currency amount is used instead. ``leaf_only`` filters out
    summary and unlisted companies.
    """
    books, requests = inputs.books, inputs.requests
    request_config = requests.select(
        "config_id",
        "ledger_id",
        col("fiscalyear").alias("period_year"),
        "period_name",
        "ledger_chart_id",
        "ccy2",
        "key_layout",
        *NATURAL_ACCOUNT_SETUP_COLUMNS,
    )
    balances = (
        books.gl_balances.where(is_actual())
        .join(request_config, _PERIOD_KEY, "left_semi")
        .select(
            *_PERIOD_KEY,
            "code_combination_id",
            col("currency_code").alias("ccy3"),
            strict_closing_balance(LOCAL_SUFFIX).alias("local"),
            strict_closing_balance(ENTERED_SUFFIX).alias("entered"),
        )
    )
    # Join to accounts before fanning out to requests, to avoid shuffling one copy of each balance per request.
    scoped_balances = (
        balances.join(
            inputs.accounts.where(is_reportable_account()), "code_combination_id"
        )
        .join(request_config, _PERIOD_KEY)
        .where(is_in_scope() & (col("chart_of_accounts_id") == col("ledger_chart_id")))
    )
    if leaf_only:
        scoped_balances = filter_leaf_companies(
            scoped_balances, books.ledgers, books.segment_values
        )
    entered = when(col("ccy3") == col("ccy2"), col("local")).otherwise(col("entered"))
    totals = (
        with_description(with_natural_account(scoped_balances), books.segment_values)
        .groupBy(
            "config_id",
            visible_segments().alias("account_segments"),
            "accountdescription",
            "ccy3",
        )
        .agg(F.sum("local").alias("local"), F.sum(entered).alias("entered"))
    )
    return with_output_columns(totals, requests, as_balance=True)


_build_layout = partial(balance_layout, "GLBALS", 14, "accountdescription")

GL_BALANCES = Extract("GLBALS", "GLBAL", gl_balances, BALANCE_COLUMNS, _build_layout)
GL_LEAF_BALANCES = Extract(
    "GLBALS_leaf",
    "GLBAL",
    partial(gl_balances, leaf_only=True),
    BALANCE_COLUMNS,
    _build_layout,
)
