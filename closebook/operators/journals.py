"""Join journal lines to their headers."""

from pyspark.sql import DataFrame

from closebook.functions.filters import is_actual, is_posted
from closebook.functions.money import accounted_amount
from closebook.sources.books import Books


def get_posted_lines(books: Books) -> DataFrame:
    """Return posted lines inner-joined to their headers, with a signed ledger-currency ``amount``."""
    lines = books.journal_lines.where(is_posted()).withColumn(
        "amount", accounted_amount()
    )
    return lines.join(books.journal_headers, "je_header_id")


def get_posted_actual_lines(books: Books) -> DataFrame:
    """Return the result of ``get_posted_lines``, excluding budgets and encumbrances."""
    return get_posted_lines(books).where(is_actual())
