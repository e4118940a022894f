"""Test the corpus pipeline end to end. A made-up word stands in for toxic content."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from closebook.workspace import get_shared_folder, stage, list_subfolders
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_rows,
    get_physical_plan,
    make_random_text,
    table,
    with_clashing_columns,
    words,
)


def write_corpus(spark, corpus_dir, rows, labels):
    docs_df = with_clashing_columns(
        table(spark, rows).withColumn("n_chars", length("text"))
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        make_random_text(i, 80) + (" you zorbhead" * 2 if i % 5 == 0 else "")
        for i in range(200)
    ]
    texts = [
        f"{text}\nSubscribe now" if i % 7 == 1 else text for i, text in enumerate(texts)
    ]
    texts += [
        make_random_text(1, 80),
        make_random_text(500, 3000),
        f"{make_random_text(500, 3000)} more",
    ]
    rows = [
        (doc_id, text, "en", "web" if doc_id % 4 else "wiki")
        for doc_id, text in enumerate(texts)
    ] + make_edge_case_rows()
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(-4, 0), *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(160))],
    )
    input_df = docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = []
    for name, apply in corpus_pipeline.STAGES:
        assert_columns_preserved(docs_df, input_df)
        docs_df = stage(apply(spark, docs_df, corpus_dir), name)
        results.append(docs_df.collect())
    non_toxic_ids, cleaned_ids, deduplicated_ids, mixed_ids, packed_ids = (
        Counter(row.doc_id for row in result) for result in results
    )

    assert Counter(row[0] for row in rows) - non_toxic_ids == Counter(range(0, 200, 5))
    assert cleaned_ids == non_toxic_ids and not any(
        "Subscribe" in row.text for row in results[1]
    )
    assert cleaned_ids - deduplicated_ids == Counter([200, 202, -1, -2, -7, None])
    assert mixed_ids.keys() <= deduplicated_ids.keys()
    assert max(Counter((row.doc_id, row.text) for row in results[3]).values()) == 3
    words_before_mix, words_after_mix = (
        sum(len(words(row.text)) for row in result) for result in results[2:4]
    )
    assert abs(words_before_mix - words_after_mix) <= 2 and all(
        row.n_chars == len(row.text) for row in results[3]
    )
    assert (
        packed_ids.keys() == mixed_ids.keys()
        and Counter(row.doc_id for row in results[4] if row.start == 0) == mixed_ids
    )


@pytest.mark.parametrize(
    "apply", [corpus_pipeline.remove_near_duplicates, corpus_pipeline.mix_sources]
)
def test_stage_shuffles_each_join_side_once(spark, corpus, configure, apply):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        get_physical_plan(
            apply(spark, spark.read.parquet(f"{corpus}/documents.parquet"), corpus)
        ).count("Exchange")
        == 2
    )


def test_pipeline_handles_empty_corpus_and_removes_intermediate_output(spark, tmp_path):
    scratch_dir = f"{get_shared_folder(spark)}/closebook"
    existing_dirs = set(list_subfolders(spark, scratch_dir, ""))
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
    (output_dir,) = set(list_subfolders(spark, scratch_dir, "")) - existing_dirs
    assert output_dir.startswith(f"{scratch_dir}/packed-corpus-")
