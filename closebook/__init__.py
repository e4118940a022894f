"""Period-close extracts, controls and analyses over accounting tables, on Spark."""

from closebook.session import build_session
from closebook.sources.books import Books, open_books

__all__ = ["Books", "build_session", "open_books"]
