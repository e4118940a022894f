"""Mix sources to target weights with exact word counts, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from closebook.llm.expressions import first_words, row_key, text_or_empty, words
from closebook.llm.prefix_sums import with_exclusive_prefix_sum
from closebook.operators.ranking import number_rows
from closebook.workspace import stage, stage_with_metrics


def plan_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return a sampling plan with each row's ``doc_id``, ``size``, ``source_size``, source ``target``, sampled amount
    (``taken``), ``source`` and ``key``.

    The budget, ``share`` of the total size, is allocated to sources by their ``weight`` in ``weights_df``, with each
    source capped at ``max_epochs`` epochs. A source contributes as many full epochs as fit in its rounded target. The
    remainder is sampled from its documents in seeded hash order, and the last document is truncated so that the
    rounded target is met exactly.

    ``size`` defaults to the word count; null or negative sizes are treated as 0, and those rows are not sampled. A
    null source is treated like any other source. Sources without a positive weight contribute nothing, and duplicate
    weight entries are summed. Duplicate rows and rows with a null id are each counted.
    """
    doc_size = greatest(
        F.size(words(text_or_empty())) if size is None else size, lit(0)
    ).cast("long")
    sizes_df = stage(
        docs_df.select(
            row_key("source").alias("key"), "source", doc_size.alias("size")
        ),
        "document-sizes",
    )
    sort_key = xxhash64("key", lit(seed))
    cumulative_df = with_exclusive_prefix_sum(
        sizes_df, ["source"], sort_key, col("size"), tie_breakers=["key"]
    )
    targets_df = compute_source_targets(
        sizes_df, weights_df, share, max_epochs
    ).withColumnRenamed("source", "target_source")
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_taken = least(
        "size", greatest(budget % epoch_size - col("before"), lit(0))
    )
    taken = call_function("div", budget, epoch_size) * col("size") + partial_epoch_taken
    return cumulative_df.join(
        targets_df, col("source").eqNullSafe(col("target_source"))
    ).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
        "source",
        "key",
    )


def mix_documents(
    docs_df: DataFrame,
    weights_df: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply the plan from ``plan_mix``, returning one row per sampled copy with the columns of ``docs_df``.

    One row per source may have its text truncated after the last sampled word. Rows with the same id, text and source
    are treated as duplicates.
    """
    plan_df = plan_mix(
        docs_df, weights_df, share=share, max_epochs=max_epochs, seed=seed
    ).where("taken > 0")
    quotas_df = stage(
        plan_df.groupBy("key", "size").agg(F.sum("taken").alias("taken")), "mix-plan"
    )
    keyed_df = docs_df.select(row_key("source").alias("key"), struct("*").alias("row"))
    remaining_words = explode(sequence("taken", lit(1), -col("size")))
    repeated_df = (
        keyed_df.join(quotas_df, "key")
        .dropDuplicates(["key"])
        .select("row", "size", remaining_words.alias("due"))
    )
    text = col("row.text")
    truncated_text = when(
        col("due") < col("size"), first_words(text, col("due"))
    ).otherwise(text)
    return repeated_df.select(
        col("row").withField("text", truncated_text).alias("row")
    ).select("row.*")


def compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return ``source_size`` and ``target`` per ``source``, redistributing capped sources' shortfall by weight."""
    source_weights_df = weights_df.select("source", col("weight").cast("double"))
    by_source = (
        sizes_df.select("source", "size")
        .unionByName(source_weights_df, allowMissingColumns=True)
        .groupBy("source")
    )
    totals_df = by_source.agg(
        F.sum("size").alias("source_size"),
        greatest(F.sum("weight"), lit(0.0)).alias("weight"),
    )
    sources_df, metrics = stage_with_metrics(
        totals_df.dropna(subset="source_size"),
        "source-sizes",
        size=F.sum("source_size"),
    )
    budget = share * (metrics["size"] or 0)
    cap = col("source_size") * max_epochs
    weight = col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = cap <= weight * size_per_weight
        capped_size, uncapped_weight = (
            sources_df.where(weight > 0)
            .agg(F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight)))
            .first()
        )
        next_size_per_weight = (
            (budget - (capped_size or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_size_per_weight <= size_per_weight:
            return sources_df.select(
                "source",
                "source_size",
                least(cap, weight * size_per_weight).alias("target"),
            )
        size_per_weight = next_size_per_weight


def assign_cyclic_weights(docs_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weights`` round-robin, ordering sources by code point, nulls last."""
    sources_df = (
        docs_df.select("source")
        .distinct()
        .withColumns({"all": lit(0), "unnamed": col("source").isNull()})
    )
    numbered_df = number_rows(
        stage(sources_df, "sources"), ["all"], ["unnamed", "source"]
    )
    return numbered_df.select(
        "source", lit(list(weights))[(col("row_no") - 1) % len(weights)].alias("weight")
    )
