"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally for intermediate results.
CLASHING_COLUMNS = (
    "key row size bits line before cell col pos position dropped taken due weight label turn fold words lines "
    "stratum copy ids start count word block place keeper root batch score"
).split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_LOWER)


def make_vocabulary(size):
    rng = random.Random(size)
    return [
        "".join(rng.choices("aeiounrstlké", k=rng.randint(2, 8))) for _ in range(size)
    ]


COMMON_WORDS = make_vocabulary(800)


def make_random_text(seed, length, vocabulary=COMMON_WORDS):
    return " ".join(random.Random(seed).choices(vocabulary, k=length))


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty and very long text, unusual whitespace and casing, and duplicate IDs and rows."""
    duplicate_row = (-7, "said twice\nsaid twice", "en", "web")
    return [
        (-1, None, "en", "web"),
        (-2, "", None, "web"),
        (-3, " \t\r\n\x0b\x0c", "en", None),
        (
            -4,
            "\n".join(make_random_text(seed, 100) for seed in range(900, 1300)),
            "en",
            "books",
        ),
        (
            -5,
            " École\u00a0İSTANBUL\u2028ΣΑΣ J\u030c <|endoftext|> 😀\x00\x1f\x85 Nul\tTAB\r\n",
            "fr",
            "émile",
        ),
        (-6, "one", "en", "web"),
        duplicate_row,
        duplicate_row,
        (-8, "one id with a first text", "en", "web"),
        (-8, "and then with quite another", "en", "web"),
        (None, "a text that has no id at all", "en", "web"),
        (None, None, None, None),
    ]


def table(spark, rows, schema=SCHEMA):
    """Create a DataFrame through Arrow so that reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def make_documents(spark, texts, extra_rows=()):
    return table(
        spark,
        [
            *((doc_id, text, "en", "web") for doc_id, text in enumerate(texts)),
            *extra_rows,
        ],
    )


def with_clashing_columns(df):
    """Add any missing CLASHING_COLUMNS, a column with a dot in its name, and a map column."""
    extra_columns = {
        name: lit(f"own {name}") for name in CLASHING_COLUMNS if name not in df.columns
    }
    return df.withColumns(
        extra_columns | {"odd.name": lit(1), "tags": create_map(lit("a"), lit(1))}
    )


def assert_columns_preserved(result_df, input_df):
    assert result_df.columns == input_df.columns
    assert all(
        row[name] == f"own {name}"
        for row in result_df.select(*CLASHING_COLUMNS).collect()
        for name in CLASHING_COLUMNS
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not re.findall(
        "Python|Pandas|InArrow|ExistingRDD|Cartesian|NestedLoop", get_physical_plan(df)
    )
