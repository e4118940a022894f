"""Layouts that format extract rows as labelled text fields, shared by file, report and JSON payload outputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    greatest,
    length,
    lit,
    lpad,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from closebook.functions.dates import format_date, format_run_timestamp
from closebook.functions.filters import is_flag_set
from closebook.functions.segments import segment_sort_key
from closebook.functions.text import (
    cleaned_description,
    or_empty,
    padded_description,
    format_amount,
    single_line,
)

# Spark config key for the source system name used in file names, and its default value.
INSTANCE_SETTING = "spark.closebook.instance"
DEFAULT_INSTANCE = "MAIN"
# Request settings that control which fields are included and how they are formatted.
_DISPLAY_SETTINGS = (
    "exclude_ledger",
    "show_period_end",
    "clean_description",
    "show_asset_class",
    "show_asset_number",
    "class_rm_leadzero",
    "class_rm_special_char",
    "custom_text",
)


@dataclass(frozen=True)
class Fields:
    """A group of adjacent fields: an array of labels derived from the request and an array of values from the row."""

    labels: Column
    values: Column


@dataclass(frozen=True)
class TextLayout:
    """The output fields and file format options of an extract.

    ``order`` is the sort key within a request. It should be unique so that rows are distributed evenly across tasks.
    Set ``rows_repeat`` when it cannot be unique because the extract may contain exact duplicate rows.
    """

    file_prefix: str
    fields: Sequence[Fields]
    order: Sequence[Column | str]
    payload_type: str | None = None
    batch_file: bool = False
    header_when_empty: bool = False
    trailing_tab: Column | None = None
    rows_repeat: bool = False

    def file_name(self, spark: SparkSession) -> Column:
        """Build a request's output file name: ``<prefix>_<INSTANCE>_<CODE>_<run time>.txt``."""
        prefix = f"{self.file_prefix}_{spark.conf.get(INSTANCE_SETTING, DEFAULT_INSTANCE).upper()}_"
        return concat(
            lit(prefix),
            upper("config_code"),
            lit("_"),
            format_run_timestamp("run_ts"),
            lit(".txt"),
        )

    def headings(self, requests: DataFrame) -> DataFrame:
        """Return one row of sink metadata per request, including ``record_count`` if available."""
        return requests.select(
            "config_id",
            "config_code",
            "output_type",
            "run_ts",
            "encrypt_flag",
            "batch_id_flag",
            *({"record_count"} & set(requests.columns)),
            self.file_name(requests.sparkSession).alias("file_name"),
            lit(self.payload_type or self.file_prefix).alias("type"),
            concat(*(group.labels for group in self.fields)).alias("labels"),
            when(lit(self.batch_file), format_run_timestamp("run_ts")).alias(
                "batch_id"
            ),
            lit(self.header_when_empty).alias("header_when_empty"),
            (lit(False) if self.trailing_tab is None else self.trailing_tab).alias(
                "trailing_tab"
            ),
        )

    def records(self, df: DataFrame, requests: DataFrame) -> DataFrame:
        """Return ``config_id``, the ``order`` sort key and the formatted ``fields`` array for each extract row."""
        return df.join(
            requests.select("config_id", *_DISPLAY_SETTINGS), "config_id"
        ).select(
            "config_id",
            struct(*self.order).alias("order"),
            concat(*(group.values for group in self.fields)).alias("fields"),
        )


def field(
    label: str, value: Column | None = None, *, shown: Column | None = None
) -> Fields:
    """Build a numeric or date field. ``value`` defaults to the column named ``label``."""
    return _single_field(
        label, or_empty(col(label).cast("string") if value is None else value), shown
    )


def text_field(
    label: str, value: Column | None = None, *, shown: Column | None = None
) -> Fields:
    """Build a free-text field, replacing any tabs and line breaks in the source data with spaces."""
    return _single_field(
        label, single_line(col(label).cast("string") if value is None else value), shown
    )


def _single_field(label: str, value: Column, shown: Column | None) -> Fields:
    labels = array(lit(label))
    values = array(value)
    if shown is None:
        return Fields(labels, values)
    return Fields(
        when(shown, labels).otherwise(array()), when(shown, values).otherwise(array())
    )


def field_list(labels: Column | str, values: Column | str) -> Fields:
    """Build a variable-length group of fields from the label and value arrays configured by the request."""
    return Fields(transform(labels, single_line), transform(values, single_line))


def key_fields() -> Fields:
    """Build the key fields from the segments and constants configured by the request."""
    return field_list("key_layout.label", "key_values")


def ledger_field(label: str = "ledger") -> Fields:
    """Build a ledger field that is included only when ``exclude_ledger`` is explicitly ``N``."""
    return text_field(label, shown=col("exclude_ledger") == "N")


def description_field(*, always_clean: bool = False) -> Fields:
    """Build the fixed-width account description field, stripping special characters if requested."""
    should_clean = lit(True) if always_clean else is_flag_set("clean_description")
    name = "accountdescription"
    return text_field(
        name,
        when(should_clean, cleaned_description(name)).otherwise(
            padded_description(name)
        ),
    )


def period_fields(*, zero_padded: bool = True) -> list[Fields]:
    """Build the fiscal year and period number fields, plus the period end date if the request enables it."""
    period_number = col("period").cast("string")
    if zero_padded:
        period_number = lpad(
            period_number, greatest(length(period_number), lit(2)), "0"
        )
    end_date = field(
        "periodenddate",
        format_date("periodenddate"),
        shown=is_flag_set("show_period_end"),
    )
    return [field("fiscalyear"), field("period", period_number), end_date]


def money_fields(digits: int) -> list[Fields]:
    """Build the currency code and amount fields for the reporting, ledger and transaction currencies."""
    fields = []
    for currency in ("ccy1", "ccy2", "ccy3"):
        fields += [
            text_field(currency),
            field(f"{currency}amt", format_amount(f"{currency}amt", digits)),
        ]
    return fields


def balance_sort_keys(*identity: str) -> list[Column | str]:
    """Return the sort keys for balances: company if visible, then a hash of the row's key columns."""
    return [segment_sort_key(1), xxhash64("account_segments", *identity)]


def balance_layout(
    file_prefix: str, digits: int, *identity: str, ledger: Sequence[str] = ("ledger",)
) -> TextLayout:
    """Build the layout shared by general ledger, payables and receivables balances."""
    fields = [
        key_fields(),
        *map(ledger_field, ledger),
        description_field(),
        *period_fields(),
        *money_fields(digits),
    ]
    return TextLayout(file_prefix, fields, balance_sort_keys("ccy3", *identity))


def transaction_layout(file_prefix: str, *details: str) -> TextLayout:
    """Build the subledger transaction layout: journal line fields plus subledger-specific detail columns."""
    date_fields = [
        field(name, format_date(name)) for name in ("periodenddate", "postingdate")
    ]
    fields = [
        key_fields(),
        ledger_field(),
        description_field(),
        *date_fields,
        field("documentnumber"),
    ]
    sort_keys = [
        segment_sort_key(5),
        "documentnumber",
        xxhash64("postingdate", "ccy2amt", *details),
    ]
    return TextLayout(
        file_prefix,
        [*fields, *map(text_field, details), *money_fields(14)],
        sort_keys,
        rows_repeat=True,
    )
