"""Test common-line removal against Python and SQL references, and the lifecycle of the line count store's runs."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from closebook.llm.expressions import WHITESPACE_CHARS
from closebook.llm.line_dedup import (
    LineCountStore,
    clean_batch,
    drop_common_lines,
    hash_lines,
)
from closebook.llm.queries import common_line_removal
from closebook.sql_specs import load_sql_spec
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents,
    lower,
    make_edge_case_rows,
    get_physical_plan,
    make_random_text,
    with_clashing_columns,
)
from tests.shared_tables import assert_matches_sql


def test_edge_cases_match_python_reference(spark):
    line_pool = [
        "Shared\n",
        " sHARED\t\r\n",
        "é\n",
        "É\n",
        "\u00a0é\n",
        "\n",
        " \n",
        *(f"line {n}\n" for n in range(60)),
    ]
    texts = [make_random_text(i, i % 9, line_pool) for i in range(40)]
    texts += ["said twice", *["one id with a first text"] * 2]
    docs_df = with_clashing_columns(make_documents(spark, texts, make_edge_case_rows()))
    rows = [(row.doc_id, (row.text or "").split("\n")) for row in docs_df.collect()]
    doc_ids_by_line = defaultdict(set)
    for doc_id, doc_lines in rows:
        for key in filter(
            None, (lower(line.strip(WHITESPACE_CHARS)) for line in doc_lines)
        ):
            doc_ids_by_line[key].add(doc_id)
    expected = Counter()
    for doc_id, doc_lines in rows:
        retained_lines = [
            line
            for line in doc_lines
            if len(doc_ids_by_line[lower(line.strip(WHITESPACE_CHARS))]) < 3
        ]
        expected[
            doc_id,
            "\n".join(retained_lines),
            len(doc_lines),
            len(doc_lines) - len(retained_lines),
        ] += 1
    cleaned_df = drop_common_lines(
        docs_df.withColumn("n_lines", lit("stale")), min_docs=3, batches=3, fanout=2
    )
    assert (
        Counter(
            map(
                tuple,
                cleaned_df.select("doc_id", "text", "n_lines", "n_dropped").collect(),
            )
        )
        == expected
    )
    assert_columns_preserved(cleaned_df.drop("n_lines", "n_dropped"), docs_df)


def test_store_compacts_runs_skips_known_lines_and_can_be_reopened(spark, tmp_path):
    store_dir = tmp_path / "the corpus's runs"
    store = LineCountStore(spark, str(store_dir), min_docs=2, fanout=2, buckets=2)
    store.add(hash_lines(make_documents(spark, ["menu\nfirst", "menu"])))
    store.add(hash_lines(make_documents(spark, ["menu\nsecond"])))
    (run,) = store.runs
    assert (run.batches, sorted(row.docs for row in run.rows.collect())) == (
        2,
        [1, 1, 2],
    )

    # Simulate the partial output of an interrupted write.
    (store_dir / "batches-2-3-buckets-2-docs-2").mkdir()
    (store_dir / "batches-2-3-buckets-2-docs-2" / "part-torn.parquet").write_bytes(
        b"torn"
    )
    reopened_store = LineCountStore(spark, str(store_dir), min_docs=2, fanout=2)
    assert (
        clean_batch(make_documents(spark, ["Menu\nfirst\nthird"]), reopened_store)
        .first()
        .text
        == "third"
    )
    assert [run.batches for run in reopened_store.runs] == [
        2,
        1,
    ] and not spark.catalog.listTables(pattern="line_run_*")
    older_df, newer_df = (run.rows for run in reopened_store.runs)
    plan = get_physical_plan(newer_df.join(older_df.hint("merge"), "line", "left_anti"))
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    with pytest.raises(ValueError, match="up to 2"):
        LineCountStore(spark, str(store_dir), min_docs=5)


def test_retried_batch_does_not_double_count_lines(spark, tmp_path):
    docs_df = make_documents(spark, ["menu\nfirst", "menu\nsecond"])
    for _ in range(2):
        store = LineCountStore(spark, str(tmp_path), min_docs=2, buckets=2)
        assert sorted(row.text for row in clean_batch(docs_df, store, 0).collect()) == [
            "first",
            "second",
        ]
        assert store.batches == 1
    with pytest.raises(ValueError, match="number 1, not 2"):
        clean_batch(docs_df, store, 2)


def test_shared_corpus_matches_sql_spec(spark, corpus, corpus_duck):
    assert_matches_sql(
        common_line_removal(spark, corpus),
        corpus_duck,
        load_sql_spec("common_line_removal"),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_common_lines(make_documents(spark, []), batches=2, fanout=2).count() == 0
    )
