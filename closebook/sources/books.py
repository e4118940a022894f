"""Access to the accounting tables of one group of companies."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from closebook.sources.schemas import OPTIONAL_COLUMNS, TABLES, TEXT, to_ddl
from closebook.workspace import read_parquet_columns


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns required by its declared schema."""


def check_columns(raw_df: DataFrame, schema: Mapping[str, str]) -> list[str]:
    """Return the optional columns missing from ``raw_df``. Raise ``MissingColumnsError`` for missing required ones."""
    source_columns = {name.lower() for name in raw_df.columns}
    missing_columns = [name for name in schema if name not in source_columns]
    if missing_required := [
        name for name in missing_columns if name not in OPTIONAL_COLUMNS
    ]:
        raise MissingColumnsError(
            f"The source lacks the columns {', '.join(missing_required)}."
        )
    return missing_columns


def cast_columns(raw_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Validate a raw table's columns and cast them to the declared schema, dropping any extra columns."""
    padded_df = raw_df.select(
        "*", *(lit(None).alias(name) for name in check_columns(raw_df, schema))
    )
    return padded_df.select(
        *(col(name).cast(dtype).alias(name) for name, dtype in schema.items())
    )


def empty_strings_to_null(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Replace empty strings with null in all string columns, as the jobs expect."""
    return df.withColumns(
        {name: nullif(name, lit("")) for name, dtype in schema.items() if dtype == TEXT}
    )


def scan_table(
    spark: SparkSession,
    path: str | None,
    schema: Mapping[str, str],
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a raw table from any Spark data source, validate and cast its columns, and convert empty strings to null."""
    return empty_strings_to_null(
        cast_columns(spark.read.load(path, format=source_format, **options), schema),
        schema,
    )


class Books:
    """Exposes the source tables as attributes, such as ``books.journal_lines``.

    Each table is loaded lazily and only once, so all steps of a job see the same files. A source that can change while
    a job runs, such as a live database, should be snapshotted first. For tables listed in ``with_empty_text``, empty
    strings are converted to null only after the ``narrowed`` filters, to preserve predicate pushdown.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        with_empty_text: Collection[str] = (),
    ):
        self.spark = spark
        self._open_table = open_table
        self._with_empty_text = frozenset(with_empty_text)
        self._opened: dict[str, DataFrame] = {}
        self._opening = {name: Lock() for name in TABLES}

    def table(self, name: str) -> DataFrame:
        """Return the source table with the given name."""
        typed_df = self._typed(name)
        return (
            empty_strings_to_null(typed_df, TABLES[name])
            if name in self._with_empty_text
            else typed_df
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self.table(name)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Books:
        """Read ``<folder>/<table>.parquet``, checking for missing columns. The files must have the declared types."""

        def open_table(name: str) -> DataFrame:
            path = f"{folder}/{name}.parquet"
            df = spark.read.schema(to_ddl(TABLES[name])).parquet(path)
            # A column missing from the data files may still be a partition column.
            if (
                TABLES[name].keys()
                - OPTIONAL_COLUMNS
                - set(read_parquet_columns(spark, path))
            ):
                check_columns(spark.read.parquet(path), TABLES[name])
            return df

        return cls(spark, open_table)

    @classmethod
    def from_raw_files(
        cls,
        spark: SparkSession,
        folder: str,
        source_format: str = "parquet",
        **options: str,
    ) -> Books:
        """Read ``<folder>/<table>.<format>``, checking for missing columns and casting to the declared types."""

        def open_table(name: str) -> DataFrame:
            raw_df = spark.read.load(
                f"{folder}/{name}.{source_format}", format=source_format, **options
            )
            return cast_columns(raw_df, TABLES[name])

        return cls(spark, open_table, TABLES)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Books:
        """Read ``<database>.<table>`` from the session catalog, validating and casting like ``from_raw_files``."""
        return cls(
            spark,
            lambda name: cast_columns(spark.table(f"{database}.{name}"), TABLES[name]),
            TABLES,
        )

    def with_tables(self, **overrides: DataFrame) -> Books:
        """Return a copy with the given tables replaced."""
        unknown_tables = sorted(set(overrides) - set(TABLES))
        if unknown_tables:
            raise ValueError(f"Unknown tables: {', '.join(unknown_tables)}.")

        def open_table(name: str) -> DataFrame:
            return overrides[name] if name in overrides else self._typed(name)

        return Books(self.spark, open_table, self._with_empty_text - overrides.keys())

    def narrowed(self, **predicates: Column | Callable[[], Column]) -> Books:
        """Return a copy with each given table filtered by its predicate, which must not match null or empty strings.

        A callable predicate is evaluated lazily, when its table is first accessed.
        """

        def open_table(name: str) -> DataFrame:
            if (predicate := predicates.get(name)) is None:
                return self._typed(name)
            return self._typed(name).where(
                predicate if isinstance(predicate, Column) else predicate()
            )

        return Books(self.spark, open_table, self._with_empty_text)

    def _typed(self, name: str) -> DataFrame:
        with self._opening[name]:
            if name not in self._opened:
                self._opened[name] = self._open_table(name)
            return self._opened[name]


Source = str | Books


def open_books(spark: SparkSession, source: Source) -> Books:
    """Open a directory of Parquet tables as ``Books``, or return ``source`` unchanged if it is already ``Books``."""
    return source if isinstance(source, Books) else Books.from_parquet(spark, source)
