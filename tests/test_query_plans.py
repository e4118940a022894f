"""Tests for the physical plan properties that determine how the extracts scale to large tables."""

import re

import pytest

from closebook import Books, open_books
from closebook.analysis.trial_balance import top_balance_movements
from closebook.extracts.assets import ASSET_BALANCES
from closebook.extracts.exchange_rates import FX_RATES
from closebook.extracts.inventory import INVENTORY_BALANCES
from closebook.extracts.journal import JOURNAL
from closebook.extracts.ledger import GL_BALANCES, GL_LEAF_BALANCES
from closebook.extracts.payables import AP_BALANCES, AP_OPEN_BALANCES
from closebook.extracts.receivables import AR_BALANCES, AR_INVOICE_BALANCES
from closebook.operators.pruning import prune_books_by_periods
from closebook.plans import loads
from closebook.plans.extract_jobs import preview_extract
from closebook.sources.schemas import TABLES
from tests.ledger_data import config, header, line, values, write_table

EXTRACTS = [
    GL_LEAF_BALANCES,
    JOURNAL,
    AP_BALANCES,
    AP_OPEN_BALANCES,
    AR_BALANCES,
    AR_INVOICE_BALANCES,
    ASSET_BALANCES,
    INVENTORY_BALANCES,
    FX_RATES,
]
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def from_views(spark, folder):
    for table_name in TABLES:
        spark.read.parquet(
            f"{folder}/{table_name}.parquet"
        ).createOrReplaceGlobalTempView(table_name)
    return Books.from_catalog(spark, "global_temp")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("extract", EXTRACTS, ids=lambda extract: extract.name)
def test_extracts_require_no_broadcast_cartesian_product_or_python_udf(
    spark, books, configure, plan_of, extract
):
    configure(NO_AUTO_BROADCAST_CONF)
    source = books(
        extract_configs=[config(extract.config_type)], journal_headers=[header(1)]
    )
    plan = plan_of(preview_extract(spark, source, extract))
    assert "Join" in plan
    assert not re.findall("Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "reader", [Books.from_parquet, Books.from_raw_files, from_views]
)
def test_ledger_and_period_filters_are_pushed_down(spark, books, plan_of, reader):
    plan = plan_of(
        preview_extract(
            spark, reader(spark, books(extract_configs=[config("GLBAL")])), GL_BALANCES
        )
    )
    (pushed_filters,) = re.findall(
        "PushedFilters: .*\nReadSchema: .*period_net_dr", plan
    )
    assert (
        "EqualTo(ledger_id,1)" in pushed_filters
        and "EqualTo(period_name,Jan-24)" in pushed_filters
    )


def test_reloading_one_period_prunes_headers_and_lines(
    spark, books, plan_of, monkeypatch
):
    monkeypatch.setattr(loads, "replace_and_read", lambda df, *_: df)
    source = books(
        journal_headers=[header(1, period_name="Feb-24"), header(7), header(9)]
    )
    plan = plan_of(loads.load_journal_tables(spark, source, only=(1, "Jan-24")))
    assert "EqualTo(ledger_id,1), EqualTo(period_name,Jan-24)" in plan
    assert re.search(
        r"GreaterThanOrEqual\(je_header_id,7\).*\nReadSchema: .*accounted_dr", plan
    )


def test_prunes_periods_between_requested_periods(spark, books):
    headers = [
        header(10 * i, period_name=name)
        for i, name in enumerate(["Jan-24", "Feb-24", "Mar-24"])
    ]
    source = books(journal_headers=headers, journal_lines=[line(0), line(10), line(20)])
    pruned_books = prune_books_by_periods(
        open_books(spark, source), [1], ["Jan-24", "Mar-24"]
    )
    assert values(pruned_books.journal_lines, "je_header_id") == [0, 20]


def test_skips_files_containing_only_other_periods(spark, books, tmp_path):
    source = books(
        extract_configs=[config("GLTRANS")],
        journal_headers=[header(1, period_name="Mar-24"), header(2)],
    )
    for header_id in (1, 2):
        write_table(
            tmp_path / f"{header_id}.parquet", "journal_lines", [line(header_id)]
        )
    # Deliberately corrupt the file so that its footer stays readable but reading its rows fails.
    with open(tmp_path / "1.parquet", "r+b") as other_period_file:
        other_period_file.seek(4)
        other_period_file.write(b"\xff" * 64)
    source_books = open_books(spark, source).with_tables(
        journal_lines=spark.read.parquet(str(tmp_path))
    )
    with pytest.raises(Exception, match="1.parquet"):
        source_books.journal_lines.collect()
    assert values(preview_extract(spark, source_books, JOURNAL), "documentnumber") == [
        2
    ]


def test_typed_journal_extract_prunes_description_column(spark, books, plan_of):
    source = books(extract_configs=[config("GLTRANS")], journal_headers=[header(1)])
    plan = plan_of(preview_extract(spark, source, JOURNAL))
    (read_schema,) = re.findall("ReadSchema: .*je_line_num.*", plan)
    assert "description" not in read_schema


def test_top_movements_apply_window_group_limit_before_shuffle(spark, books, plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial", plan_of(top_balance_movements(spark, books()))
    )


def test_all_journal_line_joins_split_skewed_partitions(
    spark, books, configure, plan_of
):
    source = books(
        extract_configs=[config("GLTRANS")],
        journal_headers=[header(1)],
        journal_lines=[line(1, line_num, line_num) for line_num in range(5000)],
    )
    configure(
        NO_AUTO_BROADCAST_CONF
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    source_books = open_books(spark, source)
    result_df = preview_extract(
        spark,
        source_books.with_tables(
            journal_lines=source_books.journal_lines.repartition(4)
        ),
        JOURNAL,
    )
    assert len(result_df.collect()) == 5000
    final_plan = plan_of(result_df).split("== Initial Plan ==")[0]
    # The header-to-request join is the only one without journal lines, so it is the only non-skewed join.
    assert (
        len(re.findall(r"SortMergeJoin(?!\(skew=true\))", final_plan))
        == 1
        < final_plan.count("skew=true")
    )
