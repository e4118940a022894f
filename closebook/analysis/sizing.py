"""Journal data profiling, for sizing extracts and setting review thresholds before a run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_entries,
    percentile_approx,
    struct,
    try_element_at,
)

from closebook.functions.money import EXACT_TOTAL_TYPE
from closebook.operators.journals import get_posted_actual_lines, get_posted_lines
from closebook.operators.skew import skew_safe_aggregate
from closebook.sources.books import Source, open_books
from closebook.workspace import stage_with_metrics

# 2^14 registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_journal_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Count posted lines and estimate distinct accounts and invoice references, per ledger and period and per ledger.

    Ledger-level rows have a null period. They merge the per-period HyperLogLog sketches to avoid rescanning the lines.
    """
    estimate_columns = {
        "account_estimate": "code_combination_id",
        "invoice_estimate": "invoice_identifier",
    }
    sketches = (
        hll_sketch_agg(column, SKETCH_PRECISION).alias(name)
        for name, column in estimate_columns.items()
    )
    return (
        get_posted_lines(open_books(spark, source))
        .groupBy("ledger_id", "period_name")
        .agg(count("*").alias("lines"), *sketches)
        .withColumn("period_name", explode(array("period_name", lit(None))))
        .groupBy("ledger_id", "period_name")
        .agg(
            F.sum("lines").alias("line_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in estimate_columns
            ),
        )
    )


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum absolute posted amount, per ledger and account type.

    Each percentile is a value present in the data. The sketch uses doubles, so if any amounts exceed double
    precision, a second pass over only those amounts restores the exact values.
    """
    books = open_books(spark, source)
    group_cols = ["ledger_id", "account_type"]
    abs_amount = col("size")
    sizes = (
        get_posted_actual_lines(books)
        .where(col("amount") != 0)
        .join(books.accounts, "code_combination_id")
        .select(*group_cols, F.abs("amount").cast(EXACT_TOTAL_TYPE).alias("size"))
    )
    loses_precision = abs_amount.cast("double").cast(EXACT_TOTAL_TYPE) != abs_amount
    approx_stats = sizes.groupBy(*group_cols).agg(
        count("*").alias("line_count"),
        percentile_approx(
            abs_amount.cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("estimates"),
        F.max(abs_amount).alias("max_amount"),
        bool_or(loses_precision).alias("has_long_sizes"),
    )
    summary, metrics = stage_with_metrics(
        approx_stats, "quantiles", restore=bool_or("has_long_sizes")
    )
    exact_amounts = lit(None).cast(f"map<double, {EXACT_TOTAL_TYPE}>")
    if metrics["restore"]:
        summary, exact_amounts = _with_exact_amounts(
            summary, sizes.where(loses_precision), group_cols
        ), col("exact")

    def quantile_at(index: int) -> Column:
        estimate = col("estimates")[index]
        return coalesce(
            try_element_at(exact_amounts, estimate), estimate.cast(EXACT_TOTAL_TYPE)
        )

    quantiles = (quantile_at(index).alias(name) for index, name in enumerate(QUANTILES))
    return summary.select(*group_cols, "line_count", *quantiles, "max_amount")


def _with_exact_amounts(
    summary: DataFrame, sizes: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Add an ``exact`` map from each group's ``estimates`` to the smallest of ``sizes`` that casts to that double."""
    group_key = struct(*group_cols).alias("group")
    estimates = summary.select(group_key, explode("estimates").alias("estimate"))
    exact_amounts = (
        sizes.select(group_key, "size", col("size").cast("double").alias("estimate"))
        .join(estimates, ["group", "estimate"], "left_semi")
        .groupBy("group", "estimate")
        .agg(F.min("size").alias("size"))
        .groupBy("group")
        .agg(map_from_entries(collect_list(struct("estimate", "size"))).alias("exact"))
    )
    return summary.select("*", group_key).join(exact_amounts, "group", "left")


def approx_busiest_accounts(
    spark: SparkSession, source: Source, min_percent: float = 1.0
) -> DataFrame:
    """Find accounts with at least ``min_percent`` of their ledger's posted lines, as candidates for separate extracts.

    Partial aggregation before the shuffle mitigates skew. A sketch would save little, so the
    estimate is the exact count.
    """
    lines = get_posted_lines(open_books(spark, source))
    account_counts = lines.groupBy("ledger_id", "code_combination_id").agg(
        count("*").alias("line_estimate")
    )
    ledger_counts = skew_safe_aggregate(
        account_counts, ["ledger_id"], ledger_lines=F.sum("line_estimate")
    )
    return account_counts.join(ledger_counts, "ledger_id").where(
        col("line_estimate") * 100 >= col("ledger_lines") * min_percent
    )
