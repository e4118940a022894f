"""Previews of the accounts that configs select, with their output keys and descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    lower,
    nullif,
    replace,
    upper,
    when,
)

from closebook.functions.segments import key_values, visible_layout
from closebook.functions.text import (
    cleaned_description,
    join_values,
    padded_description,
    strip_special_characters,
)
from closebook.operators.accounts import (
    DEFAULT_LANGUAGE,
    get_ledger_setup,
    with_description,
    with_natural_account,
    with_segment_list,
)
from closebook.operators.scope import match_rules, get_scoped_accounts
from closebook.operators.skew import repartition_evenly
from closebook.plans.run import SCOPE_TABLE
from closebook.sinks.tables import replace_and_read
from closebook.sources.books import Books, Source, open_books
from closebook.workspace import resolve_output_folder

# Only the first segments of a chart of accounts are selectable, and the company segment has a fixed label.
LAST_CATALOG_SEGMENT = 4
COMPANY_LABEL = "companycode"


def account_scope(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store the accounts matched by each rule of each config, overwriting those configs' partitions."""
    books = open_books(spark, source)
    path = f"{resolve_output_folder(spark, output)}/{SCOPE_TABLE}"
    configs = books.extract_configs
    return replace_and_read(
        match_rules(books.accounts, configs),
        path,
        ["config_id"],
        configs.select("config_id"),
    )


def get_accounts_with_layouts(books: Books) -> DataFrame:
    """Return one row per config and in-scope account, with the config's ``key_layout``. Includes invalid configs."""
    configs = books.extract_configs
    layouts = configs.select("config_id", visible_layout("layout").alias("key_layout"))
    accounts = repartition_evenly(
        get_scoped_accounts(books.accounts, match_rules(books.accounts, configs)),
        "code_combination_id",
    )
    return (
        accounts.withColumn("config_id", explode("scope"))
        .drop("scope")
        .join(layouts, "config_id")
    )


def get_account_layout_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the labels and cleaned key for each config and in-scope account."""
    return get_accounts_with_layouts(open_books(spark, source)).select(
        "config_id",
        "code_combination_id",
        join_values("key_layout.label").alias("labels"),
        join_values(key_values()).alias("segments"),
    )


def describe_accounts(
    spark: SparkSession, source: Source, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return the natural account, its segment position and its description for each ledger and account in its chart."""
    books = open_books(spark, source)
    ledgers = get_ledger_setup(books.ledgers).withColumnRenamed(
        "ledger_chart_id", "chart_of_accounts_id"
    )
    accounts = with_natural_account(
        with_segment_list(books.accounts).join(ledgers, "chart_of_accounts_id")
    )
    return with_description(accounts, books.segment_values, language).select(
        "ledger_id",
        "code_combination_id",
        col("natural_position").alias("segment_position"),
        "natural_account",
        "accountdescription",
    )


def render_descriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Render each account's description as a fixed-width field, with and without special characters."""
    return describe_accounts(spark, source).select(
        "ledger_id",
        "code_combination_id",
        padded_description("accountdescription").alias("padded"),
        cleaned_description("accountdescription").alias("cleaned"),
    )


def segment_catalog(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite the stored catalog of each ledger's selectable segments and their default labels."""
    segments = open_books(spark, source).ledgers.select(
        "ledger_id", "chart_of_accounts_id", inline("segments")
    )
    name = lower("segment_name")
    label = nullif(replace(strip_special_characters(name), lit(" ")), lit(""))
    catalog = segments.where(col("segment_num") <= LAST_CATALOG_SEGMENT).select(
        "ledger_id",
        "chart_of_accounts_id",
        "application_column_name",
        "segment_name",
        col("segment_num").alias("display_order"),
        upper("segment_name").alias("column_name"),
        when(name == "company", COMPANY_LABEL).otherwise(label).alias("label"),
    )
    return replace_and_read(
        catalog,
        f"{resolve_output_folder(spark, output)}/segment_catalog",
        ["chart_of_accounts_id"],
    )
