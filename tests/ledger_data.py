"""Builders for small synthetic source tables: one EUR ledger with monthly periods, reported in USD at 1.10."""

from calendar import monthrange
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook import open_books
from closebook.sources.schemas import TABLES, to_ddl


def make_period(number):
    start = date(2024, number, 1)
    end = start.replace(day=monthrange(2024, number)[1])
    return dict(
        period_name=f"{start:%b-%y}",
        period_year=2024,
        period_num=number,
        start_date=start,
        end_date=end,
    )


def make_ledger(**changes):
    segments = [
        dict(
            segment_num=1,
            segment_name="Company",
            application_column_name="SEGMENT1",
            value_set_name="COMPANIES",
        ),
        dict(
            segment_num=2,
            segment_name="Account",
            application_column_name="SEGMENT2",
            value_set_name="ACCOUNTS",
            attribute_type="GL_ACCOUNT",
        ),
    ]
    defaults = dict(
        ledger_id=1,
        ledger_name="Main",
        currency_code="EUR",
        chart_of_accounts_id=10,
        segments=segments,
    )
    return (
        defaults | dict(periods=[make_period(number) for number in (1, 2, 3)]) | changes
    )


def make_segment_value(flex_value, description=None, **changes):
    defaults = dict(value_set_name="ACCOUNTS", language_code="US", summary_flag="N")
    return defaults | dict(flex_value=flex_value, description=description) | changes


def make_rate(amount, day="2024-01-31", rate_type="Period End", pair="EUR/USD"):
    from_currency, to_currency = pair.split("/")
    quote = dict(
        conversion_date=day,
        conversion_type=rate_type,
        user_conversion_type=rate_type,
        conversion_rate=amount,
    )
    return dict(from_currency=from_currency, to_currency=to_currency) | quote


def make_displayed_segment(number, label=None, **changes):
    return (
        dict(
            segment_name=f"SEGMENT{number}",
            segment_label=label or f"key{number}",
            segment_disp="Y",
        )
        | changes
    )


def config(config_type, config_id=1, **changes):
    id_fields = dict(
        config_id=config_id,
        config_code=f"close_{config_id}",
        config_type=config_type,
        output_type="S",
    )
    request = dict(
        ledger_id=1,
        chart_of_accounts_id=10,
        fiscal_year=2024,
        period_name="Jan-24",
        global_currency="USD",
    )
    options = dict(
        run_ts="2024-02-03 14:05:06",
        rules=[dict(rule_name="All")],
        layout=[make_displayed_segment(1), make_displayed_segment(2)],
    )
    return id_fields | request | options | changes


def make_account(account_id, *segments, **changes):
    defaults = dict(
        code_combination_id=account_id,
        chart_of_accounts_id=10,
        account_type="A",
        enabled_flag="Y",
    )
    segment_fields = {
        f"segment{number}": segment for number, segment in enumerate(segments, 1)
    }
    return (
        defaults
        | segment_fields
        | dict(concatenated_segments=".".join(map(str, segments)))
        | changes
    )


def make_balance(amount, account_id=1, **changes):
    key = dict(
        ledger_id=1,
        code_combination_id=account_id,
        currency_code="EUR",
        actual_flag="A",
    )
    period = dict(period_name="Jan-24", period_year=2024, period_num=1)
    zero_amounts = {
        name: 0
        for name, data_type in TABLES["gl_balances"].items()
        if data_type.startswith("decimal")
    }
    return (
        key
        | period
        | zero_amounts
        | dict(period_net_dr=amount, period_net_dr_beq=amount)
        | changes
    )


def header(header_id, posted="2024-01-15 09:00:00", **changes):
    journal = dict(
        je_header_id=header_id,
        batch_name="Batch",
        journal_name=f"Journal {header_id}",
        actual_flag="A",
    )
    dates = dict(
        default_effective_date="2024-01-15",
        posted_date=posted,
        last_update_date=posted or "2024-01-15",
    )
    return (
        journal
        | dict(ledger_id=1, period_name="Jan-24", currency_code="EUR")
        | dates
        | changes
    )


def line(header_id, number=1, amount=10, account_id=1, **changes):
    key = dict(
        je_header_id=header_id, je_line_num=number, code_combination_id=account_id
    )
    return (
        key
        | dict(
            status="P",
            creation_date="2024-01-14",
            accounted_dr=amount,
            entered_dr=amount,
        )
        | changes
    )


def make_payable(amount, day="2024-01-10", **changes):
    entry = dict(
        source_entity_id=1,
        record_type="ENTRY",
        ledger_id=1,
        code_combination_id=1,
        source_application_id=200,
    )
    posting = dict(
        gl_date=day,
        trx_currency_code="EUR",
        acctd_rounded_cr=amount,
        entered_rounded_cr=amount,
    )
    return entry | posting | changes


def make_open_item(local_amount, entered_amount, day="2024-01-10", **changes):
    open_item = dict(
        record_type="OPEN_ITEM",
        acctd_rounded_rem_amount=local_amount,
        entered_rounded_rem_amount=entered_amount,
    )
    return make_payable(None, day, trx_currency_code="CHF") | open_item | changes


def make_invoice_records(number, lines, due_dates):
    """Build a CHF invoice for customer 3: lines of (class, amount, ledger amount) on account 1, plus instalments."""
    distribution = dict(
        customer_trx_id=number,
        record_type="DISTRIBUTION",
        ledger_id=1,
        code_combination_id=1,
    )
    schedule = dict(
        customer_trx_id=number,
        record_type="SCHEDULE",
        customer_id=3,
        invoice_currency_code="CHF",
    )
    return [
        *(
            distribution
            | dict(
                account_class=account_class, amount=amount, acctd_amount=local_amount
            )
            for account_class, amount, local_amount in lines
        ),
        *(schedule | dict(gl_date=day) for day in due_dates),
    ]


def make_stock_records(quantities, cost, date_received="2024-01-10"):
    """Build rows for item 8 in organization 4 on account 1: a receipt per quantity, a frozen cost and a category."""
    item = dict(inventory_item_id=8, organization_id=4)
    organization = dict(
        organization_code="M1",
        organization_name="Mill",
        ledger_id=1,
        material_account=1,
    )
    on_hand = (
        item
        | organization
        | dict(
            record_type="ONHAND", subinventory_code="Store", date_received=date_received
        )
    )
    return [
        *(
            on_hand | dict(primary_transaction_quantity=quantity)
            for quantity in quantities
        ),
        item | dict(record_type="COST", cost_type="Frozen", item_cost=cost),
        item | dict(record_type="CATEGORY", category_set_id=6, category_id=1),
    ]


def make_asset_records(book, costs, account_ids, asset_class="1000"):
    """Build rows for asset 7 in one book: a version per cost, a distribution per account and a duplicated category."""

    def make_record(record_type, **columns):
        return (
            dict(
                asset_id=7,
                record_type=record_type,
                book_type_code=book,
                date_effective="2020-01-01",
            )
            | columns
        )

    book_fields = dict(
        ledger_id=1, book_class="CORPORATE", date_placed_in_service="2020-01-01"
    )
    category_fields = dict(
        asset_cost_acct=asset_class, asset_cost_account_ccid=1, reserve_account_ccid=1
    )
    return [
        *(make_record("BOOK", original_cost=cost, **book_fields) for cost in costs),
        *(
            make_record("DISTRIBUTION", code_combination_id=account_id)
            for account_id in account_ids
        ),
        *[make_record("CATEGORY", **category_fields)] * 2,
    ]


def write_table(path, table, rows):
    """Write rows to a single Parquet file, casting dates and amounts from strings or numbers to the declared types."""
    schema = TABLES[table]
    typed_rows = [
        {name: _typed(value, schema[name]) for name, value in row.items()}
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            typed_rows, to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
        ),
        path,
    )


def write_books(folder, **rows):
    """Write all source tables. Defaults to one ledger, rate, account and account description; the rest are empty."""
    defaults = dict(
        ledgers=[make_ledger()],
        daily_rates=[make_rate("1.10")],
        accounts=[make_account(1, "01", "1000")],
        segment_values=[make_segment_value("1000", "Cash")],
    )
    for table in TABLES:
        write_table(
            f"{folder}/{table}.parquet", table, (defaults | rows).get(table, [])
        )
    return str(folder)


def with_failing_column(spark, source, table, column):
    """Open the source tables with one column that raises on non-null values, to simulate a disk failure."""
    books = open_books(spark, source)
    failing_column = when(col(column).isNull(), col(column)).otherwise(
        raise_error("made-up failure")
    )
    return books.with_tables(
        **{table: books.table(table).withColumn(column, failing_column)}
    )


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as scalars for a single column, with decimals as strings."""
    collected_rows = df.select(*columns).collect()
    rows = [
        tuple(f"{value:f}" if isinstance(value, Decimal) else value for value in row)
        for row in collected_rows
    ]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    return sorted_rows if len(columns) > 1 else [row[0] for row in sorted_rows]


def _typed(value, data_type):
    if value is None:
        return None
    if data_type.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and data_type in ("date", "timestamp_ntz"):
        return (date if data_type == "date" else datetime).fromisoformat(value)
    return value
