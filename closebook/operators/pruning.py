"""Data skipping for stored tables. Literal filters are pushed down to the scan; join conditions are not."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from closebook.sources.books import Books


def filter_to_key_range(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Keep the rows of ``df`` whose ``column`` lies between its minimum and maximum in ``keys_df``.

    The bounds are computed eagerly so that they can be pushed down as literals. If the table is roughly clustered by
    that column, only the relevant range is scanned, however much history it holds.
    """
    data_type = keys_df.schema[column].dataType
    lower, upper = keys_df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return df.where(
        col(column).between(lit(lower).cast(data_type), lit(upper).cast(data_type))
    )


def prune_books_by_journals(books: Books, header_filter: Column) -> Books:
    """Restrict the books to journal headers matching ``header_filter`` and to lines within their id ranges.

    Lines have no period or posting time to filter on, but they are roughly clustered by header id.
    """
    pruned = books.narrowed(journal_headers=header_filter)
    return pruned.narrowed(journal_lines=partial(_within_id_ranges, pruned))


def prune_books_by_periods(
    books: Books, ledger_ids: Sequence[int], period_names: Sequence[str]
) -> Books:
    """Prune balances and journals to the given ledgers and periods, and payables to the given ledgers."""
    in_ledgers = col("ledger_id").isin(*ledger_ids)
    in_periods = in_ledgers & col("period_name").isin(*period_names)
    return prune_books_by_journals(
        books.narrowed(gl_balances=in_periods, ap_records=in_ledgers), in_periods
    )


def _within_id_ranges(books: Books) -> Column:
    """Build a predicate from one header id range per period, so periods between the selected ones are skipped too."""
    header_id = col("je_header_id")
    merged_ranges = []
    period_ranges = (
        books.journal_headers.groupBy("period_name")
        .agg(F.min(header_id), F.max(header_id))
        .drop("period_name")
    )
    for min_id, max_id in sorted(period_ranges.collect()):
        if merged_ranges and min_id <= merged_ranges[-1][1] + 1:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], max_id)
        else:
            merged_ranges.append([min_id, max_id])
    return reduce(
        or_, (header_id.between(*bounds) for bounds in merged_ranges), lit(False)
    )
