"""Account attributes derived from the ledger setup: natural account, description and leaf status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, collect_set, explode, get

from closebook.functions.segments import segment_at, segment_array, segment_position
from closebook.operators.skew import skew_safe_aggregate
from closebook.sources.schemas import SEGMENT_COLUMNS

NATURAL_ACCOUNT_ATTRIBUTE = "GL_ACCOUNT"
DEFAULT_LANGUAGE = "US"


def with_segment_list(accounts: DataFrame) -> DataFrame:
    """Replace the nine segment columns with the array column ``account_segments``."""
    return accounts.withColumn("account_segments", segment_array()).drop(
        *SEGMENT_COLUMNS
    )


def get_ledger_setup(ledgers: DataFrame) -> DataFrame:
    """Return each ledger's name, currency and chart, and the position and value set of its natural account segment."""
    natural_segment = get(
        F.filter(
            "segments",
            lambda segment: segment.attribute_type == NATURAL_ACCOUNT_ATTRIBUTE,
        ),
        0,
    )
    return ledgers.select(
        "ledger_id",
        "ledger_name",
        col("currency_code").alias("ledger_currency"),
        col("chart_of_accounts_id").alias("ledger_chart_id"),
        segment_position(natural_segment.application_column_name).alias(
            "natural_position"
        ),
        natural_segment.value_set_name.alias("natural_value_set"),
    )


def with_natural_account(df: DataFrame) -> DataFrame:
    """Add ``natural_account`` to rows that have ``account_segments`` and their ledger's ``natural_position``."""
    return df.withColumn("natural_account", segment_at("natural_position"))


def with_ledger_accounts(
    facts: DataFrame, ledgers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Join facts to their ledger setup and account, dropping those outside the ledger's chart of accounts."""
    joined = facts.join(with_segment_list(accounts), "code_combination_id").join(
        get_ledger_setup(ledgers), "ledger_id"
    )
    return with_natural_account(
        joined.where(col("chart_of_accounts_id") == col("ledger_chart_id"))
    )


def with_description(
    df: DataFrame, segment_values: DataFrame, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Add ``accountdescription`` for each row's ``natural_account`` in its ``natural_value_set``.

    The minimum description per join key is used, so duplicate values never fan out rows. There is no fallback language.
    """
    join_keys = ["natural_value_set", "natural_account"]
    descriptions = segment_values.where(col("language_code") == language)
    descriptions = descriptions.select(
        "value_set_name", "flex_value", "description"
    ).toDF(*join_keys, "description")
    return df.join(
        skew_safe_aggregate(
            descriptions, join_keys, accountdescription=F.min("description")
        ),
        join_keys,
        "left",
    )


def filter_leaf_companies(
    df: DataFrame, ledgers: DataFrame, segment_values: DataFrame
) -> DataFrame:
    """Keep rows whose first segment is a leaf (non-summary) value in any value set that their ledger uses."""
    value_sets = ledgers.select(
        "ledger_id", explode("segments.value_set_name").alias("value_set_name")
    )
    leaves = segment_values.where(col("summary_flag") == "N").withColumnRenamed(
        "flex_value", "company"
    )
    return (
        df.withColumn("company", col("account_segments")[0])
        .join(
            skew_safe_aggregate(
                leaves, ["company"], leaf_in=collect_set("value_set_name")
            ),
            "company",
        )
        .join(
            skew_safe_aggregate(
                value_sets, ["ledger_id"], ledger_sets=collect_set("value_set_name")
            ),
            "ledger_id",
        )
        .where(arrays_overlap("leaf_in", "ledger_sets"))
        .drop("company", "leaf_in", "ledger_sets")
    )
