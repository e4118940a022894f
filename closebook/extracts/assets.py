"""Fixed asset extract: the original cost of assets in service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, collect_set, explode, sort_array

from closebook.extracts import layouts
from closebook.extracts.common import (
    MONEY_COLUMNS,
    PERIOD_COLUMNS,
    Extract,
    ExtractInputs,
    with_output_columns,
)
from closebook.functions.filters import (
    is_flag_set,
    is_current,
    is_record_type,
    matches_if_set,
    is_at_or_before_day_start,
    within_bounds,
)
from closebook.functions.money import coalesce_zero
from closebook.functions.segments import visible_segments
from closebook.functions.text import clean_key
from closebook.operators.accounts import with_description
from closebook.operators.scope import is_in_scope
from closebook.operators.skew import skew_safe_aggregate, hint_merge_join

_ASSET_BOOK_KEY = ["asset_id", "book_type_code"]
_ASSET_CLASS_KEY = ["assetclass", "asset_cost_account_ccid"]


def asset_balances(inputs: ExtractInputs) -> DataFrame:
    """Compute cost per request, visible segments of the distribution account, asset and asset class.

    The full original cost, without depreciation, is reported for every distinct account the asset is assigned to and
    for each of its current and historical classes. Identical costs are deduplicated across books.

    To avoid join fan-out across costs, distributions and classes, each step pre-aggregates by set of books before the
    next join. This is safe because rows with the same set of books are either all included or all excluded.
    """
    requests = inputs.requests
    classified_costs = (
        _aggregate_assigned_costs(inputs)
        .join(hint_merge_join(_get_asset_classes(inputs)), "asset_id")
        .where(arrays_overlap("shared_books", "class_books"))
        .join(
            requests.select("config_id", "class_from", "class_to", "natural_value_set"),
            "config_id",
        )
        .where(
            within_bounds(
                col("assetclass").try_cast("decimal(38,10)"), "class_from", "class_to"
            )
        )
    )
    group_keys = [
        "config_id",
        "natural_value_set",
        "account_segments",
        "asset_id",
        *_ASSET_CLASS_KEY,
    ]
    totals = skew_safe_aggregate(classified_costs, group_keys, local=F.sum("cost"))
    totals = totals.withColumns(
        {"entered": col("local"), "natural_account": col("assetclass")}
    )
    rows = with_output_columns(
        with_description(totals, inputs.books.segment_values), requests, as_balance=True
    )
    return rows.withColumns({"assetnumber": col("asset_id"), "ccy3": col("ccy2")})


def _book_set() -> Column:
    return sort_array(collect_set("book_type_code"))


def _aggregate_book_costs(inputs: ExtractInputs) -> DataFrame:
    """Sum distinct costs per request, asset and set of ``books`` sharing them, then explode to one row per book."""
    filters = inputs.requests.select(
        "config_id",
        "ledger_id",
        "periodenddate",
        "asset_from",
        "asset_to",
        col("book_type_code").alias("wanted_book"),
        col("book_class").alias("wanted_class"),
    )
    return (
        inputs.books.asset_records.where(is_current("BOOK"))
        .join(filters, "ledger_id")
        .where(
            is_at_or_before_day_start("date_placed_in_service", "periodenddate")
            & matches_if_set("book_type_code", "wanted_book")
            & matches_if_set("book_class", "wanted_class")
            & within_bounds("asset_id", "asset_from", "asset_to")
        )
        .groupBy("config_id", "asset_id", coalesce_zero("original_cost").alias("cost"))
        .agg(_book_set().alias("books"))
        .groupBy("config_id", "asset_id", "books")
        .agg(F.sum("cost").alias("cost"))
        .withColumn("book_type_code", explode("books"))
    )


def _aggregate_assigned_costs(inputs: ExtractInputs) -> DataFrame:
    """Sum cost per request, asset, visible segments and ``shared_books``, counting it once per distinct account.

    ``shared_books`` is the set of books that contain both the cost and the account assignment.
    """
    assignments = (
        inputs.books.asset_records.where(is_current("DISTRIBUTION"))
        .select(*_ASSET_BOOK_KEY, "code_combination_id")
        .distinct()
        .join(inputs.accounts, "code_combination_id")
    )
    return (
        assignments.join(
            hint_merge_join(_aggregate_book_costs(inputs)), _ASSET_BOOK_KEY
        )
        .where(is_in_scope())
        .groupBy("config_id", "asset_id", "account_segments", "books", "cost")
        .agg(_book_set().alias("shared_books"))
        .join(inputs.requests.select("config_id", "key_layout"), "config_id")
        .groupBy(
            "config_id",
            "asset_id",
            visible_segments().alias("account_segments"),
            "shared_books",
        )
        .agg(F.sum("cost").alias("cost"))
    )


def _get_asset_classes(inputs: ExtractInputs) -> DataFrame:
    """Return each asset's current and historical classes whose cost and reserve accounts exist, with their books."""
    categories = inputs.books.asset_records.where(
        is_record_type("CATEGORY") & col("asset_cost_acct").isNotNull()
    )
    for account_column in ("asset_cost_account_ccid", "reserve_account_ccid"):
        account_ids = inputs.books.accounts.select(
            col("code_combination_id").alias(account_column)
        )
        categories = categories.join(
            hint_merge_join(account_ids), account_column, "left_semi"
        )
    grouped_classes = categories.withColumnRenamed(
        "asset_cost_acct", "assetclass"
    ).groupBy("asset_id", *_ASSET_CLASS_KEY)
    return grouped_classes.agg(_book_set().alias("class_books"))


def _build_layout() -> layouts.TextLayout:
    asset_class = clean_key(
        col("assetclass"),
        is_flag_set("class_rm_leadzero"),
        is_flag_set("class_rm_special_char"),
    )
    fields = [
        layouts.key_fields(),
        layouts.text_field(
            "assetclass", asset_class, shown=is_flag_set("show_asset_class")
        ),
        layouts.field("assetnumber", shown=is_flag_set("show_asset_number")),
        layouts.ledger_field(),
        layouts.description_field(always_clean=True),
        *layouts.period_fields(zero_padded=False),
        *layouts.money_fields(10),
    ]
    sort_keys = layouts.balance_sort_keys(
        "assetnumber", "assetclass", "asset_cost_account_ccid"
    )
    return layouts.TextLayout("FABALS", fields, sort_keys, payload_type="FA")


ASSET_BALANCES = Extract(
    "FABALS",
    "FA",
    asset_balances,
    (
        "config_id",
        "segments",
        "assetclass",
        "assetnumber",
        "ledger",
        *PERIOD_COLUMNS,
        *MONEY_COLUMNS,
    ),
    _build_layout,
)
