"""Tests for repeated writes to stored tables: partition overwrites, merges and backfills."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, explode, lit

from closebook import open_books
from closebook.plans.loads import (
    gl_balance_backfill,
    load_journal_tables,
    merge_payables_entries,
    read_payables_balances,
)
from closebook.sinks.merged_table import MergedTable
from closebook.sinks.tables import replace_and_read, replace_partitions
from tests.ledger_data import (
    make_balance,
    header,
    line,
    make_payable,
    make_rate,
    values,
)


def test_clears_partitions_with_special_or_null_values(spark, tmp_path):
    path = str(tmp_path / "my tables")
    partition_values = ["a b", "50%/x=y", "001", None, "kept"]
    df = spark.range(1).select("id", explode(lit(partition_values)).alias("name"))
    assert set(values(replace_and_read(df, path, ["name"]), "name")) == set(
        partition_values
    )
    replace_partitions(
        df.limit(0),
        path,
        ["name"],
        df.select("name").where("name IS DISTINCT FROM 'kept'"),
    )
    assert values(spark.read.schema(df.schema).parquet(path), "name") == ["kept"]


def test_rerun_lists_only_target_partitions_and_clears_each_once(spark, output):
    df = spark.range(1).select(
        "id", explode(lit(["{own}", "emptied", "other"])).alias("name")
    )
    target_partitions_df = df.select("name").where("name != 'other'")
    replace_partitions(df, output, ["name"])
    # Add a directory with an extra partition level so that partition discovery on the whole table would fail.
    df.write.parquet(f"{output}/name=stray/level=2")
    file_listings = []
    for _ in range(2):
        assert values(
            replace_and_read(
                df.where("name = '{own}'"), output, ["name"], target_partitions_df
            ),
            "name",
        ) == ["{own}"]
        file_listings.append(set(Path(output, "name=emptied").iterdir()))
    assert (
        file_listings[0] == file_listings[1]
        and spark.read.parquet(f"{output}/name=emptied").count() == 0
    )


def test_failed_merge_leaves_table_unchanged(spark, output):
    def fail_merge(existing_df, _):
        return existing_df.where(
            assert_true(col("id") == 0, "made-up failure").isNull()
        )

    table = MergedTable(spark, output, "id bigint", ["id"])
    assert table.read().count() == 0
    assert table.merge("first", spark.range(2), DataFrame.union)
    with pytest.raises(PySparkException, match="made-up failure"):
        table.merge("second", spark.range(2, 3), fail_merge)
    assert values(table.read(), "id") == [0, 1]
    assert table.merge("second", spark.range(2, 3), DataFrame.union)
    assert not table.merge("first", spark.range(2), DataFrame.union)
    assert values(table.read(), "id") == [0, 1, 2]


def test_merge_rewrites_only_affected_buckets_and_can_clear_them(spark, output):
    table = MergedTable(spark, output, "id bigint", ["id"], buckets=8)
    table.merge(0, spark.range(100), DataFrame.union)
    files_before = set(Path(output, "rows").rglob("part-*"))
    table.merge(1, spark.range(100, 101), DataFrame.union)
    table.merge(2, spark.range(0), DataFrame.union)
    files_after = set(Path(output, "rows").rglob("part-*"))
    assert (
        len(files_after - files_before) == 1
        and files_before < files_after
        and values(table.read(), "id") == list(range(101))
    )
    table.merge(3, spark.range(1, 101), DataFrame.subtract)
    assert values(MergedTable(spark, output, "id bigint", ["id"]).read(), "id") == [0]


def test_payables_merge_is_null_safe_and_idempotent(spark, books, output):
    opening_batch = [make_payable(1), make_payable(2, trx_currency_code=None)]
    later_batch = [
        make_payable(4, trx_currency_code=None),
        make_payable(8, trx_currency_code="CHF"),
        make_payable(16, None),
    ]
    for batch_id, entries in (
        ("opening", opening_batch),
        ("later", later_batch),
        ("later", later_batch),
    ):
        merge_payables_entries(
            open_books(spark, books(ap_records=entries)).ap_records, output, batch_id
        )
    balances_df = read_payables_balances(spark, output)
    assert values(
        balances_df, "trx_currency_code", "local_balance", "merge_action"
    ) == [
        ("CHF", "8.00000000", "inserted"),
        ("EUR", "1.00000000", "unchanged"),
        (None, "6.00000000", "updated"),
    ]


def test_reload_overwrites_only_target_period_in_loaded_and_quarantine_stores(
    spark, books, output
):
    headers = [
        header(1),
        header(2, period_name="Feb-24"),
        header(3, period_name="jan-24"),
        header(4, ledger_id=9),
    ]
    lines = [line(1, account_id=99), *(line(header_id) for header_id in (2, 3, 4, 5))]
    initial_df = load_journal_tables(
        spark, books(journal_headers=headers, journal_lines=lines), output
    )
    assert values(initial_df, "outcome") == [
        "loaded",
        "no_account",
        "no_header",
        "no_ledger",
        "no_period",
    ]
    load_journal_tables(
        spark,
        books(journal_headers=headers, journal_lines=[line(1)]),
        output,
        only=(1, "Jan-24"),
    )
    assert values(
        spark.read.parquet(f"{output}/journals/store=loaded"),
        "je_header_id",
        "segment2",
    ) == [
        (1, "1000"),
        (2, "1000"),
    ]
    assert values(
        spark.read.parquet(f"{output}/journals/store=quarantine"), "je_header_id"
    ) == [3, 4, 5]


def test_backfill_reports_missing_rates_and_can_reprocess_one_period(
    spark, books, output
):
    balances = [make_balance(10), make_balance(20, period_name="Feb-24")]
    initial_df = gl_balance_backfill(
        spark,
        books(gl_balances=balances, daily_rates=[make_rate(2, "2024-02-10")]),
        output,
    )
    assert values(initial_df, "period_name", "usd_amount") == [
        ("Feb-24", "40.00"),
        ("Jan-24", None),
    ]
    assert values(
        spark.read.parquet(f"{output}/company_balances/missing_rates"), "period_name"
    ) == ["Jan-24"]
    gl_balance_backfill(spark, books(gl_balances=balances), output, only=(1, "Jan-24"))
    stored_df = spark.read.parquet(f"{output}/company_balances/rows")
    assert values(stored_df, "period_name", "usd_amount") == [
        ("Feb-24", "40.00"),
        ("Jan-24", "11.00"),
    ]
    assert spark.read.parquet(f"{output}/company_balances/missing_rates").count() == 0
