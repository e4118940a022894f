"""Declared schemas of the source tables, as mappings from column name to Spark type."""

from collections.abc import Mapping

SEGMENT_NUMBERS = range(1, 10)
SEGMENT_COLUMNS = tuple(f"segment{number}" for number in SEGMENT_NUMBERS)

ID = "bigint"
INT = "int"
TEXT = "string"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
MONEY = "decimal(24,8)"


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def get_string_columns(schema: Mapping[str, str]) -> list[str]:
    """Return the names of the schema's string columns."""
    return [name for name, data_type in schema.items() if data_type == TEXT]


def _array_of_structs(**fields: str) -> str:
    return f"array<struct<{to_ddl(fields)}>>"


LEDGERS = {
    "ledger_id": ID,
    "ledger_name": TEXT,
    "currency_code": TEXT,
    "chart_of_accounts_id": ID,
    "periods": _array_of_structs(
        period_name=TEXT,
        period_year=INT,
        period_num=INT,
        start_date=DATE,
        end_date=DATE,
    ),
    "segments": _array_of_structs(
        segment_num=INT,
        segment_name=TEXT,
        application_column_name=TEXT,
        value_set_name=TEXT,
        attribute_type=TEXT,
    ),
    "definition_codes": "array<string>",
    "definition_sources": "array<string>",
    "subledger_sources": "array<string>",
}

SEGMENT_VALUES = {
    "value_set_name": TEXT,
    "flex_value": TEXT,
    "language_code": TEXT,
    "description": TEXT,
    "summary_flag": TEXT,
    "parent_flex_value": TEXT,
}

DAILY_RATES = {
    "from_currency": TEXT,
    "to_currency": TEXT,
    "conversion_date": DATE,
    "conversion_type": TEXT,
    "user_conversion_type": TEXT,
    "conversion_rate": "decimal(28,18)",
}

EXTRACT_CONFIGS = {
    "config_id": ID,
    "config_code": TEXT,
    "config_type": TEXT,
    "output_type": TEXT,
    "run_ts": TIMESTAMP,
    "ledger_id": ID,
    "chart_of_accounts_id": ID,
    "fiscal_year": INT,
    "period_name": TEXT,
    "cutoff_days": INT,
    "global_currency": TEXT,
    "balance_sheet_only": TEXT,
    "exclude_ledger": TEXT,
    "show_period_end": TEXT,
    "clean_description": TEXT,
    "incremental_flag": TEXT,
    "encrypt_flag": TEXT,
    "batch_id_flag": TEXT,
    "rate_type": TEXT,
    "type_id": TEXT,
    "date_mode": TEXT,
    "base_date": DATE,
    "date_mask": TEXT,
    "custom_text": TEXT,
    "book_type_code": TEXT,
    "book_class": TEXT,
    "asset_from": ID,
    "asset_to": ID,
    "class_from": INT,
    "class_to": INT,
    "show_asset_class": TEXT,
    "show_asset_number": TEXT,
    "class_rm_leadzero": TEXT,
    "class_rm_special_char": TEXT,
    "org_from": ID,
    "org_to": ID,
    "item_from": ID,
    "item_to": ID,
    "cost_type": TEXT,
    "category_set_id": ID,
    "rules": _array_of_structs(
        rule_name=TEXT,
        active=TEXT,
        **{
            f"{segment}_{suffix}": TEXT
            for segment in SEGMENT_COLUMNS
            for suffix in ("from", "to", "exclude")
        },
    ),
    "layout": _array_of_structs(
        segment_name=TEXT,
        segment_label=TEXT,
        segment_desc=TEXT,
        segment_disp=TEXT,
        rm_leadzero=TEXT,
        rm_special_char=TEXT,
    ),
    "extras": _array_of_structs(column_name=TEXT, column_label=TEXT, display_yn=TEXT),
    "marks": _array_of_structs(
        fiscal_year=INT, period_name=TEXT, last_extract_date=TIMESTAMP
    ),
}

ACCOUNTS = {
    "code_combination_id": ID,
    "chart_of_accounts_id": ID,
    **dict.fromkeys(SEGMENT_COLUMNS, TEXT),
    "concatenated_segments": TEXT,
    "account_type": TEXT,
    "enabled_flag": TEXT,
}

JOURNAL_HEADERS = {
    "je_header_id": ID,
    "je_batch_id": ID,
    "batch_name": TEXT,
    "ledger_id": ID,
    "period_name": TEXT,
    "default_effective_date": DATE,
    "posted_date": TIMESTAMP,
    "last_update_date": TIMESTAMP,
    "currency_code": TEXT,
    "actual_flag": TEXT,
    "journal_name": TEXT,
    "je_category": TEXT,
    "je_source": TEXT,
    "accrual_rev_period_name": TEXT,
    "reversed_je_header_id": ID,
}

JOURNAL_LINES = {
    "je_header_id": ID,
    "je_line_num": INT,
    "code_combination_id": ID,
    "status": TEXT,
    "creation_date": TIMESTAMP,
    "description": TEXT,
    "tax_code": TEXT,
    "invoice_identifier": TEXT,
    "accounted_dr": MONEY,
    "accounted_cr": MONEY,
    "entered_dr": MONEY,
    "entered_cr": MONEY,
}

GL_BALANCES = {
    "ledger_id": ID,
    "code_combination_id": ID,
    "currency_code": TEXT,
    "actual_flag": TEXT,
    "period_name": TEXT,
    "period_year": INT,
    "period_num": INT,
    "begin_balance_dr": MONEY,
    "begin_balance_cr": MONEY,
    "period_net_dr": MONEY,
    "period_net_cr": MONEY,
    "begin_balance_dr_beq": MONEY,
    "begin_balance_cr_beq": MONEY,
    "period_net_dr_beq": MONEY,
    "period_net_cr_beq": MONEY,
}

AP_RECORDS = {
    "source_entity_id": ID,
    "record_type": TEXT,
    "ledger_id": ID,
    "code_combination_id": ID,
    "source_application_id": INT,
    "party_id": ID,
    "gl_date": TIMESTAMP,
    "trx_currency_code": TEXT,
    "acctd_rounded_dr": MONEY,
    "acctd_rounded_cr": MONEY,
    "entered_rounded_dr": MONEY,
    "entered_rounded_cr": MONEY,
    "acctd_rounded_rem_amount": MONEY,
    "entered_rounded_rem_amount": MONEY,
}

AR_RECORDS = {
    "customer_trx_id": ID,
    "record_type": TEXT,
    "ledger_id": ID,
    "code_combination_id": ID,
    "account_class": TEXT,
    "amount": MONEY,
    "acctd_amount": MONEY,
    "customer_id": ID,
    "invoice_currency_code": TEXT,
    "gl_date": TIMESTAMP,
}

ASSET_RECORDS = {
    "asset_id": ID,
    "record_type": TEXT,
    "book_type_code": TEXT,
    "date_effective": TIMESTAMP,
    "date_ineffective": TIMESTAMP,
    "ledger_id": ID,
    "book_class": TEXT,
    "original_cost": MONEY,
    "date_placed_in_service": TIMESTAMP,
    "code_combination_id": ID,
    "category_id": ID,
    "asset_cost_acct": TEXT,
    "asset_cost_account_ccid": ID,
    "reserve_account_ccid": ID,
}

STOCK_RECORDS = {
    "inventory_item_id": ID,
    "record_type": TEXT,
    "organization_id": ID,
    "organization_code": TEXT,
    "organization_name": TEXT,
    "ledger_id": ID,
    "subinventory_code": TEXT,
    "material_account": ID,
    "primary_transaction_quantity": "decimal(18,5)",
    "date_received": TIMESTAMP,
    "cost_type": TEXT,
    "item_cost": MONEY,
    "category_set_id": ID,
    "category_id": ID,
}

CONFIG_OUTPUTS = {
    "config_id": ID,
    "output_location": TEXT,
    "class_rm_leadzero": TEXT,
    "class_rm_special_char": TEXT,
}

OUTPUT_DIRECTORIES = {
    "directory_id": ID,
    "directory_path": TEXT,
}

# Columns that may be missing from a source, in which case they are read as null.
OPTIONAL_COLUMNS = frozenset({"class_rm_leadzero", "class_rm_special_char"})

TABLES = {
    "ledgers": LEDGERS,
    "segment_values": SEGMENT_VALUES,
    "daily_rates": DAILY_RATES,
    "extract_configs": EXTRACT_CONFIGS,
    "accounts": ACCOUNTS,
    "journal_headers": JOURNAL_HEADERS,
    "journal_lines": JOURNAL_LINES,
    "gl_balances": GL_BALANCES,
    "ap_records": AP_RECORDS,
    "ar_records": AR_RECORDS,
    "asset_records": ASSET_RECORDS,
    "stock_records": STOCK_RECORDS,
    "config_outputs": CONFIG_OUTPUTS,
    "output_directories": OUTPUT_DIRECTORIES,
}
