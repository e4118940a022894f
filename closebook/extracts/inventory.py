"""Inventory extract: the value of stock on hand."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from closebook.extracts import layouts
from closebook.extracts.common import (
    MONEY_COLUMNS,
    PERIOD_COLUMNS,
    Extract,
    ExtractInputs,
    with_output_columns,
    with_account_description,
)
from closebook.functions.filters import (
    is_record_type,
    matches_if_set,
    is_at_or_before_day_start,
    within_bounds,
)
from closebook.functions.money import extended_cost, coalesce_zero, multiply_by_count
from closebook.operators.scope import restrict_to_scope
from closebook.operators.skew import hint_merge_join

STOCKED_ITEM_KEY = ["inventory_item_id", "organization_id"]
# Sentinel for values too large to compute, so that the overflow affects only their own request.
_AMOUNT_UPPER_BOUND = Decimal(10**18)
_OUTPUT_COLUMN_NAMES = {
    "organization_id": "orgid",
    "organization_code": "orgcode",
    "organization_name": "orgdescription",
    "cost_type": "costtype",
    "category_set_id": "categoryset",
    "inventory_item_id": "item",
}


def inventory_balances(inputs: ExtractInputs) -> DataFrame:
    """Compute stock value per request, material account, organization, item, category set, cost type and unit cost.

    The value is quantity times unit cost. Stock is reported under every cost type and category set that the request
    does not filter out, and is counted once per cost row and per category within a set. Receipts are summed, and costs
    and categories counted, before joining, so the join does not fan out beyond the output grain.
    """
    stock_records = inputs.books.stock_records
    requests = inputs.requests
    grouped_costs = stock_records.where(is_record_type("COST")).groupBy(
        *STOCKED_ITEM_KEY, "cost_type", "item_cost"
    )
    grouped_categories = stock_records.where(is_record_type("CATEGORY")).groupBy(
        *STOCKED_ITEM_KEY, "category_set_id"
    )
    filters = requests.select(
        "config_id",
        col("cost_type").alias("wanted_cost_type"),
        col("category_set_id").alias("wanted_category_set"),
    )
    quantity = multiply_by_count("quantity", col("cost_rows") * col("category_rows"))
    unit_cost = coalesce_zero("item_cost")
    is_in_range = (
        F.abs(quantity.cast("double") * unit_cost.cast("double")) < _AMOUNT_UPPER_BOUND
    )
    stock_values = (
        _get_received_quantities(inputs)
        .join(
            hint_merge_join(grouped_costs.agg(count("*").alias("cost_rows"))),
            STOCKED_ITEM_KEY,
        )
        .join(
            hint_merge_join(grouped_categories.agg(count("*").alias("category_rows"))),
            STOCKED_ITEM_KEY,
        )
        .join(filters, "config_id")
        .where(matches_if_set("cost_type", "wanted_cost_type"))
        .where(matches_if_set("category_set_id", "wanted_category_set"))
        .withColumn(
            "local",
            when(~is_in_range, _AMOUNT_UPPER_BOUND).otherwise(
                extended_cost(quantity, unit_cost)
            ),
        )
        .withColumn("entered", col("local"))
    )
    rows = with_output_columns(
        with_account_description(stock_values, inputs), requests, as_balance=True
    )
    return rows.withColumn("ccy3", col("ccy2")).withColumnsRenamed(_OUTPUT_COLUMN_NAMES)


def _get_received_quantities(inputs: ExtractInputs) -> DataFrame:
    """Sum the quantities received by 00:00 on the period's last day.

    A request that is missing either organization bound matches no rows.
    """
    filters = inputs.requests.select(
        "config_id",
        "ledger_id",
        "periodenddate",
        "org_from",
        "org_to",
        "item_from",
        "item_to",
    )
    totals = (
        inputs.books.stock_records.where(is_record_type("ONHAND"))
        .withColumnRenamed("material_account", "code_combination_id")
        .join(filters, "ledger_id")
        .where(
            is_at_or_before_day_start("date_received", "periodenddate")
            & col("organization_id").between(col("org_from"), col("org_to"))
            & within_bounds("inventory_item_id", "item_from", "item_to")
        )
        .groupBy(
            "config_id",
            "code_combination_id",
            *STOCKED_ITEM_KEY,
            "organization_code",
            "organization_name"
        )
        .agg(F.sum("primary_transaction_quantity").alias("quantity"))
    )
    return restrict_to_scope(totals, inputs.accounts)


def _build_layout() -> layouts.TextLayout:
    fields = [
        layouts.key_fields(),
        *map(layouts.text_field, _OUTPUT_COLUMN_NAMES.values()),
        layouts.ledger_field(),
        layouts.description_field(always_clean=True),
        *layouts.period_fields(zero_padded=False),
        *layouts.money_fields(13),
    ]
    sort_keys = layouts.balance_sort_keys(*_OUTPUT_COLUMN_NAMES.values(), "item_cost")
    return layouts.TextLayout("INBALS", fields, sort_keys, payload_type="INV")


INVENTORY_BALANCES = Extract(
    "INBALS",
    "INV",
    inventory_balances,
    (
        "config_id",
        "segments",
        *_OUTPUT_COLUMN_NAMES.values(),
        "ledger",
        *PERIOD_COLUMNS,
        *MONEY_COLUMNS,
    ),
    _build_layout,
)
