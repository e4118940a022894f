"""Helpers for the shared test tables: dirty data injection, DuckDB views, and result comparison."""

from collections import Counter

import duckdb

from closebook.sources.schemas import OPTIONAL_COLUMNS, TABLES

# Columns that are never null in the source data.
REQUIRED_COLUMNS = {
    "ledgers": "ledger_id ledger_name chart_of_accounts_id periods segments",
    "segment_values": "value_set_name flex_value language_code summary_flag",
    "daily_rates": "from_currency to_currency conversion_date conversion_type",
    "extract_configs": "config_id config_code run_ts",
    "accounts": "code_combination_id chart_of_accounts_id concatenated_segments",
    "journal_headers": "je_header_id ledger_id period_name default_effective_date last_update_date currency_code "
    "actual_flag journal_name",
    "journal_lines": "je_header_id je_line_num code_combination_id",
    "gl_balances": "ledger_id code_combination_id currency_code actual_flag period_name",
    "ap_records": "source_entity_id record_type ledger_id source_application_id",
    "ar_records": "customer_trx_id record_type",
    "asset_records": "asset_id record_type book_type_code date_effective",
    "stock_records": "inventory_item_id record_type organization_id",
    "config_outputs": "config_id",
    "output_directories": "directory_id directory_path",
}
TABLES_WITH_UNIQUE_KEYS = {
    "ledgers",
    "extract_configs",
    "accounts",
    "journal_headers",
    "journal_lines",
    "config_outputs",
}


def inject_nulls_and_duplicates(source_dir, target_dir):
    """Copy the tables, nulling about 1 in 30 nullable values and duplicating about 1 in 20 rows where no unique key applies."""
    for table, schema in TABLES.items():
        nullable_columns = [
            name
            for name in schema
            if name not in (*REQUIRED_COLUMNS[table].split(), *OPTIONAL_COLUMNS)
        ]
        null_exprs = (
            f"if(hash(md5(t::VARCHAR || '{name}')) % 30 = 0, NULL, {name}) AS {name}"
            for name in nullable_columns
        )
        select_list = (
            f"* REPLACE ({', '.join(null_exprs)})" if nullable_columns else "*"
        )
        query = f"SELECT {select_list} FROM '{source_dir}/{table}.parquet' t"
        if table not in TABLES_WITH_UNIQUE_KEYS:
            query = f"{query} UNION ALL {query} WHERE hash(t) % 20 = 0"
        duckdb.execute(f"COPY ({query}) TO '{target_dir}/{table}.parquet'")


def register_views(connection, data_dir):
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )


def assert_matches_sql(df, connection, sql):
    """Assert that ``df`` and the query have the same columns and multiset of rows, comparing doubles to nine significant digits."""
    cursor = connection.cursor().execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    expected = Counter(map(_normalize_row, cursor.fetchall()))
    actual = Counter(map(_normalize_row, df.collect()))
    assert expected, "The comparison would be empty."
    assert (list(expected - actual)[:3], list(actual - expected)[:3]) == ([], [])


def _normalize_row(row):
    return tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
