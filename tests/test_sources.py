"""Tests for reading raw source tables."""

import json

import pytest

from closebook import Books, open_books
from closebook.plans.loads import load_journal_tables
from closebook.sources.books import MissingColumnsError
from closebook.sources.schemas import JOURNAL_LINES
from tests.ledger_data import values


def test_raw_files_are_cast_to_schema_and_empty_strings_become_null(spark, tmp_path):
    raw_record = dict.fromkeys(JOURNAL_LINES) | dict(
        je_header_id="7", description="", accounted_dr="0.12345678", other=1
    )
    (tmp_path / "journal_lines.json").write_text(json.dumps(raw_record))
    lines_df = Books.from_raw_files(spark, str(tmp_path), "json").journal_lines
    assert dict(lines_df.dtypes) == JOURNAL_LINES
    assert values(lines_df, "je_header_id", "description", "accounted_dr") == [
        (7, None, "0.12345678")
    ]


def test_load_raises_on_missing_column(spark, tmp_path):
    spark.range(1).toDF("ledger_id").write.parquet(str(tmp_path / "ledgers.parquet"))
    with pytest.raises(MissingColumnsError, match="ledger_name"):
        load_journal_tables(spark, str(tmp_path))


def test_default_reader_raises_on_missing_column(spark, books, tmp_path):
    open_books(spark, books()).journal_lines.drop("accounted_cr").write.parquet(
        str(tmp_path / "journal_lines.parquet")
    )
    with pytest.raises(MissingColumnsError, match="accounted_cr"):
        open_books(spark, str(tmp_path)).table("journal_lines")


def test_reads_tables_from_catalog(spark, books):
    open_books(spark, books()).accounts.createOrReplaceGlobalTempView("accounts")
    assert values(
        Books.from_catalog(spark, "global_temp").accounts, "concatenated_segments"
    ) == ["01.1000"]


def test_with_tables_rejects_unknown_table(spark, books):
    with pytest.raises(ValueError, match="journals"):
        open_books(spark, books()).with_tables(journals=spark.range(1))
