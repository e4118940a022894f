"""Completeness checks for data that the extracts silently drop or merge."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    when,
)

from closebook.extracts.journal import JOURNAL, get_requested_lines
from closebook.extracts.ledger import GL_BALANCES
from closebook.functions.dates import initial_watermark
from closebook.functions.filters import (
    is_flag_set,
    is_actual,
    is_posted,
    is_record_type,
)
from closebook.functions.money import closing_balance, total
from closebook.functions.segments import key_values, visible_layout, visible_segments
from closebook.functions.text import join_values
from closebook.operators.scope import is_in_scope
from closebook.plans.run import start_run
from closebook.previews.accounts import get_accounts_with_layouts
from closebook.sources.books import Source, open_books

# Foreign keys to the accounts table, as (table, record type or None for all rows, column).
ACCOUNT_REFERENCES = (
    ("journal_lines", None, "code_combination_id"),
    ("gl_balances", None, "code_combination_id"),
    ("ap_records", None, "code_combination_id"),
    ("ar_records", "DISTRIBUTION", "code_combination_id"),
    ("asset_records", "DISTRIBUTION", "code_combination_id"),
    ("asset_records", "CATEGORY", "asset_cost_account_ccid"),
    ("asset_records", "CATEGORY", "reserve_account_ccid"),
    ("stock_records", "ONHAND", "material_account"),
)


def orphan_account_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find null or unknown account ids in the ledger and subledgers, with a row count for each."""
    books = open_books(spark, source)

    def select_references(
        table: str, record_type: str | None, column: str
    ) -> DataFrame:
        df = (
            books.table(table).where(is_record_type(record_type))
            if record_type
            else books.table(table)
        )
        return df.select(lit(table), lit(column), column).toDF(
            "table_name", "column_name", "missing_id"
        )

    return (
        reduce(
            DataFrame.union,
            (select_references(*foreign_key) for foreign_key in ACCOUNT_REFERENCES),
        )
        .groupBy("table_name", "column_name", "missing_id")
        .agg(count("*").alias("row_count"))
        .join(
            books.accounts, col("missing_id") == col("code_combination_id"), "left_anti"
        )
    )


def journal_exclusion_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Count the lines in each journal config's ledger and period as extracted or by their first exclusion reason."""
    inputs = start_run(spark, source, None, JOURNAL).inputs(JOURNAL)
    journal_reason = (
        when(
            ~(is_posted() & (col("posted_date") > initial_watermark())).eqNullSafe(
                True
            ),
            "not_posted",
        )
        .when(~is_actual(), "not_actual")
        .when(col("batch_name").isNull(), "no_batch")
    )
    account_reason = (
        when(col("enabled").isNull(), "no_account")
        .when(~col("enabled"), "disabled_account")
        .when(is_in_scope(), "extracted")
        .otherwise("out_of_scope")
    )
    accounts = inputs.books.accounts.select(
        "code_combination_id", is_flag_set("enabled_flag").alias("enabled")
    )
    return (
        get_requested_lines(inputs)
        .groupBy("config_id", "code_combination_id", journal_reason.alias("reason"))
        .agg(
            count("*").alias("lines"),
            F.sum("accounted_dr").alias("debit"),
            F.sum("accounted_cr").alias("credit"),
        )
        .join(accounts, "code_combination_id", "left")
        .join(
            inputs.accounts.select("code_combination_id", "scope"),
            "code_combination_id",
            "left",
        )
        .groupBy("config_id", coalesce("reason", account_reason).alias("reason"))
        .agg(
            F.sum("lines").alias("line_count"),
            total("debit").alias("debit"),
            total("credit").alias("credit"),
        )
    )


def scope_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts with a non-zero balance that are not covered by any balance config for their ledger and period."""
    inputs = start_run(spark, source, None, GL_BALANCES).inputs(GL_BALANCES)
    period_key = ["ledger_id", "period_name"]
    configs_by_period = inputs.requests.groupBy(*period_key).agg(
        collect_list("config_id").alias("configs")
    )
    return (
        inputs.books.gl_balances.where(is_actual())
        .join(configs_by_period, period_key, "left_semi")
        .groupBy(*period_key, "code_combination_id")
        .agg(total(closing_balance()).alias("local_balance"))
        .where(col("local_balance") != 0)
        .join(inputs.books.accounts, "code_combination_id")
        .join(
            inputs.accounts.select("code_combination_id", "scope"),
            "code_combination_id",
            "left",
        )
        .join(configs_by_period, period_key)
        .where(col("scope").isNull() | ~arrays_overlap("scope", "configs"))
        .select(
            *period_key,
            "code_combination_id",
            "concatenated_segments",
            "account_type",
            "local_balance",
            size("configs").cast("bigint").alias("config_count"),
        )
    )


def cleaned_key_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find output keys shared by distinct visible segment combinations once zeros and punctuation are stripped."""
    books = open_books(spark, source)
    layouts = books.extract_configs.select(
        "config_id", visible_layout("layout").alias("key_layout")
    )
    return (
        get_accounts_with_layouts(books)
        .groupBy("config_id", visible_segments().alias("account_segments"))
        .agg(
            count("*").alias("accounts"), F.min("code_combination_id").alias("first_id")
        )
        .join(layouts, "config_id")
        .groupBy("config_id", join_values(key_values()).alias("segments"))
        .agg(
            count("*").alias("raw_key_count"),
            F.sum("accounts").alias("account_count"),
            F.min("first_id").alias("first_account_id"),
        )
        .where(col("raw_key_count") > 1)
    )
