"""Find owners (parent records) whose rows are equal as multisets, without collecting rows or comparing pairwise."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from closebook.operators.skew import skew_safe_aggregate
from closebook.workspace import stage, staged_for_now

RowHash = Callable[[int, Sequence[str]], Column]


def _seeded_hash(seed: int, columns: Sequence[str]) -> Column:
    return xxhash64(lit(seed), *columns)


def find_equal_multisets(
    owners: DataFrame,
    rows: DataFrame,
    owner_col: str,
    content_cols: Sequence[str],
    row_hash: RowHash = _seeded_hash,
    **measures: Column,
) -> DataFrame:
    """Return duplicate owners: those equal in all other ``owners`` columns and in the ``content_cols`` of their rows.

    Adds ``first_owner`` (the group's smallest), ``group_size``, ``row_count`` and the aggregate ``measures``. Owners
    are grouped by an order-independent fingerprint, the sum of their row hashes. Groups are then verified row by row,
    and in the unlikely case of a hash collision the search is retried with another seed, so the result is exact. The
    compared columns must not be null.
    """
    match_keys = [*owners.drop(owner_col).columns, "row_count", "fingerprint"]
    for seed in count():
        fingerprint = F.sum(row_hash(seed, content_cols).cast("decimal(20,0)"))
        aggregations = {
            "row_count": F.count("*"),
            "fingerprint": fingerprint,
            **measures,
        }
        per_owner = rows.groupBy(owner_col).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        with staged_for_now(
            per_owner.join(owners, owner_col), "fingerprints"
        ) as fingerprints:
            groups = skew_safe_aggregate(
                fingerprints,
                match_keys,
                first_owner=F.min(owner_col),
                group_size=F.count("*"),
            )
            candidates = stage(
                fingerprints.join(groups.where(col("group_size") > 1), match_keys).drop(
                    "fingerprint"
                ),
                "twins",
            )
        if _find_mismatched_rows(candidates, rows, owner_col, content_cols).isEmpty():
            return candidates


def _find_mismatched_rows(
    candidates: DataFrame, rows: DataFrame, owner_col: str, content_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose occurrence count differs between members of a group."""
    group_cols = ["first_owner", "group_size"]
    occurrences = (
        rows.join(candidates, owner_col)
        .groupBy(*group_cols, owner_col, *content_cols)
        .agg(F.count("*").alias("occurrences"))
    )
    owner_counts = occurrences.groupBy(*group_cols, *content_cols, "occurrences").agg(
        F.count("*").alias("holders")
    )
    return owner_counts.where(col("holders") != col("group_size"))
