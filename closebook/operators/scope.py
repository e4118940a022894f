"""Resolve the accounts in scope for a request from its segment range and exclusion rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    inline,
    posexplode,
    struct,
)

from closebook.functions.filters import BALANCE_SHEET_TYPES, is_flag_set
from closebook.operators.accounts import with_segment_list
from closebook.operators.skew import (
    skew_safe_aggregate,
    hint_merge_join,
    repartition_evenly,
)
from closebook.sources.schemas import SEGMENT_COLUMNS

# Segments are compared as strings, with null treated as '0'. A null bound leaves that side of the range open. Exclusion
# lists are comma-separated and matched exactly, without trimming. A null list excludes the literal value '*'.
_SEGMENT_VALUE_TEMPLATES = ("coalesce({0}, '0') AS {0}",)
_RULE_BOUND_TEMPLATES = ("{0}_from", "{0}_to", "{0}_exclude")
_CONDITION_TEMPLATES = (
    "({0}_from IS NULL OR {0} >= {0}_from)",
    "({0}_to IS NULL OR {0} <= {0}_to)",
    "if({0}_exclude IS NULL, {0} <> '*', find_in_set({0}, {0}_exclude) = 0)",
)


def _expand_segment_templates(templates: Sequence[str]) -> list[str]:
    return [
        template.format(segment)
        for segment in SEGMENT_COLUMNS
        for template in templates
    ]


def get_account_rules(configs: DataFrame) -> DataFrame:
    """Return the distinct rules, each with a ``uses`` array of config ids and 1-based rule numbers.

    Configs for a chart of accounts often share rules, so deduplicating avoids evaluating a rule twice per account.
    """
    filter_cols = (
        "chart_of_accounts_id",
        is_flag_set("balance_sheet_only").alias("balance_sheet_only"),
    )
    rules = configs.select("config_id", *filter_cols, posexplode("rules")).select(
        "*", "col.*"
    )
    bound_cols = _expand_segment_templates(_RULE_BOUND_TEMPLATES)
    rule_ref = struct("config_id", (col("pos") + 1).alias("rule_no"))
    return rules.groupBy("chart_of_accounts_id", "balance_sheet_only", *bound_cols).agg(
        collect_list(rule_ref).alias("uses")
    )


def match_rules(accounts: DataFrame, configs: DataFrame) -> DataFrame:
    """Return one row per config, rule and matching account in the config's chart of accounts.

    A config without rules matches no accounts. Null segments are filled before the join to keep the join condition
    small enough for the JVM to compile.
    """
    account_segments = accounts.withColumn(
        "on_balance_sheet", col("account_type").isin(*BALANCE_SHEET_TYPES)
    ).selectExpr(
        "code_combination_id",
        "chart_of_accounts_id",
        "concatenated_segments",
        "on_balance_sheet",
        *_expand_segment_templates(_SEGMENT_VALUE_TEMPLATES),
    )
    return (
        repartition_evenly(account_segments, "code_combination_id")
        .join(get_account_rules(configs), "chart_of_accounts_id")
        .where(
            " AND ".join(
                [
                    "(on_balance_sheet OR NOT balance_sheet_only)",
                    *_expand_segment_templates(_CONDITION_TEMPLATES),
                ]
            )
        )
        .select(inline("uses"), "code_combination_id", "concatenated_segments")
    )


def get_scoped_accounts(accounts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per in-scope account, with a ``scope`` array of the config ids that cover it.

    ``matches`` is the output of ``match_rules``. An account is in scope when a rule matches any account with the same
    ``concatenated_segments``. Each account appears once, so a single join adds both segments and scope to a fact
    table, and overlapping rules do not cause double counting.
    """
    scope_by_segments = skew_safe_aggregate(
        matches, ["concatenated_segments"], scope=collect_set("config_id")
    )
    scoped_accounts = with_segment_list(accounts).join(
        hint_merge_join(scope_by_segments), "concatenated_segments"
    )
    return scoped_accounts.drop("concatenated_segments")


def is_in_scope() -> Column:
    """Return a condition that is true when the row's ``config_id`` is in its account's ``scope`` array."""
    return array_contains("scope", col("config_id"))


def restrict_to_scope(df: DataFrame, scoped_accounts: DataFrame) -> DataFrame:
    """Join to the output of ``get_scoped_accounts`` and keep rows whose account is in scope for their config."""
    return (
        df.join(scoped_accounts, "code_combination_id")
        .where(is_in_scope())
        .drop("scope")
    )
