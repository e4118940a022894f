"""Shared extract components: inputs, the extract definition, and the final currency translation and labelling step."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from closebook.extracts.layouts import TextLayout
from closebook.functions.money import (
    OUT_OF_RANGE_ERROR,
    overflows_cents_type,
    raise_on_overflow,
    round_to_cents,
    translate,
    translate_balance,
)
from closebook.functions.segments import key_values
from closebook.functions.text import join_values
from closebook.operators.accounts import with_description, with_natural_account
from closebook.sources.books import Books

PERIOD_COLUMNS = ("accountdescription", "fiscalyear", "period", "periodenddate")
MONEY_COLUMNS = ("ccy1", "ccy1amt", "ccy2", "ccy2amt", "ccy3", "ccy3amt")
BALANCE_COLUMNS = ("config_id", "segments", "ledger", *PERIOD_COLUMNS, *MONEY_COLUMNS)
NATURAL_ACCOUNT_SETUP_COLUMNS = ("natural_position", "natural_value_set")

Written = TypeVar("Written")


@dataclass(frozen=True)
class ExtractInputs:
    """Source tables, valid requests of one type (``resolve_requests``) and their accounts (``get_scoped_accounts``).

    ``accounts`` is ``None`` for exchange-rate requests.
    """

    books: Books
    requests: DataFrame
    accounts: DataFrame | None

    def without(self, config_ids: Sequence[int]) -> "ExtractInputs":
        """Return a copy that excludes the requests with the given config IDs."""
        return replace(
            self, requests=self.requests.where(~col("config_id").isin(*config_ids))
        )


@dataclass(frozen=True)
class Extract:
    """Definition of an extract type.

    ``compute`` returns the rows for all requests at once. ``columns`` lists the persisted columns; the rest are used by
    the text ``layout``. An ``incremental`` extract expects requests with a ``low_mark`` and a ``high_mark``.
    """

    name: str
    config_type: str
    compute: Callable[[ExtractInputs], DataFrame]
    columns: tuple[str, ...]
    layout: Callable[[], TextLayout]
    incremental: bool = False

    @property
    def text_layout(self) -> TextLayout:
        """The built ``layout``, cached per Spark context to avoid rebuilding its many expressions."""
        return _get_cached_layout(self.layout, SparkSession.active().sparkContext)

    def rows(self, inputs: ExtractInputs) -> DataFrame:
        """Compute the typed rows and select the persisted columns."""
        return self.compute(inputs).select(*self.columns)

    def rendered(self, inputs: ExtractInputs) -> tuple[DataFrame, DataFrame]:
        """Return the records and headers rendered with the extract's ``TextLayout``."""
        layout = self.text_layout
        return layout.records(self.compute(inputs), inputs.requests), layout.headings(
            inputs.requests
        )

    def without_overflows(
        self, inputs: ExtractInputs, write_fn: Callable[[ExtractInputs], Written]
    ) -> tuple[Written, list[int]]:
        """Call ``write_fn`` for the requests whose amounts do not overflow. Return its result and the skipped IDs.

        The first attempt includes all requests. Only if it fails with an overflow does one extra pass identify every
        affected request, after which the write is retried without them.
        """
        try:
            return write_fn(inputs), []
        except Exception as error:
            if (
                OUT_OF_RANGE_ERROR not in str(error)
                or "overflow" not in (rows := self.compute(inputs)).columns
            ):
                raise
        overflowed_ids = rows.where("overflow").agg(collect_set("config_id")).first()[0]
        return write_fn(inputs.without(overflowed_ids)), overflowed_ids


@lru_cache(maxsize=64)
def _get_cached_layout(
    layout: Callable[[], TextLayout], context: SparkContext
) -> TextLayout:
    return layout()


def with_account_description(rows: DataFrame, inputs: ExtractInputs) -> DataFrame:
    """Add ``natural_account`` and ``accountdescription`` to rows with ``account_segments``, using the ledger setup."""
    account_setup = inputs.requests.select("config_id", *NATURAL_ACCOUNT_SETUP_COLUMNS)
    return with_description(
        with_natural_account(rows.join(account_setup, "config_id")),
        inputs.books.segment_values,
    )


def with_output_columns(
    rows: DataFrame, requests: DataFrame, *, as_balance: bool = False
) -> DataFrame:
    """Add each row's output key, period and rounded amounts in reporting, ledger and transaction currency.

    ``rows`` must have ``config_id``, ``account_segments``, ``ccy3`` and the unrounded ``local`` and ``entered``
    amounts. The request is joined at this late stage to keep its layout out of shuffles. ``as_balance`` selects the
    two-step rounding of ``translate_balance``. An out-of-range amount raises an error when evaluated; the ``overflow``
    column flags the affected rows.
    """
    request_attributes = requests.select(
        "config_id",
        col("ledger_id").alias("ledger"),
        "ledger_name",
        "fiscalyear",
        "period",
        "periodenddate",
        "ccy1",
        "ccy2",
        "rate",
        "key_layout",
    )
    if as_balance:
        reporting_amount = translate_balance(
            "local", "rate", col("ccy1") == col("ccy2")
        )
    else:
        reporting_amount = translate("local", "rate")
    output_key_values = key_values()
    has_source_overflow = overflows_cents_type("local") | overflows_cents_type(
        "entered"
    )
    return rows.join(request_attributes, "config_id").withColumns(
        {
            "key_values": output_key_values,
            "segments": join_values(output_key_values),
            "ccy1amt": raise_on_overflow(reporting_amount, "local"),
            "ccy2amt": raise_on_overflow(round_to_cents("local"), "local"),
            "ccy3amt": raise_on_overflow(round_to_cents("entered"), "entered"),
            "overflow": has_source_overflow
            | overflows_cents_type("local", "rate", 3 if as_balance else 2),
        }
    )
