"""Test shard balance, edge cut size, and the prefix sums that both depend on."""

import random
from collections import Counter, defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from closebook.llm.prefix_sums import with_exclusive_prefix_sum
from closebook.llm.queries import shard_assignment
from closebook.llm.sharding import (
    assign_shards,
    compute_document_sizes,
    build_group_edges,
    write_shards,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_native_plan,
    make_documents,
    make_edge_case_rows,
    table,
    with_clashing_columns,
)

SIZED = "doc_id long, size long"
LINKS = "a long, b long"


def assert_shards_balanced(rows, n_shards):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += max(row.size or 0, 0)
        slots_by_shard[row.shard].append(row.slot)
    assert slots_by_shard.keys() <= set(range(n_shards)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    max_doc_size = max(row.size or 0 for row in rows)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / n_shards) <= max_doc_size
        for shard in range(n_shards)
    )


def test_prefix_sums_match_window_function(spark):
    skewed_group_expr = "nullif(least(id % 10, 3), 0) AS group"
    df = spark.range(3000).selectExpr(
        "id", skewed_group_expr, "id % 4 AS rank", "id % 7 AS size"
    )
    sort_key = xxhash64(col("id") % 1000)
    result_df = with_exclusive_prefix_sum(
        df, ["group"], sort_key, col("size"), priority=["rank"], tie_breakers=["id"]
    )
    expected = F.sum("size").over(
        Window.partitionBy("group").orderBy("rank", sort_key, "id")
    ) - col("size")
    assert sorted(result_df.collect()) == sorted(df.select("*", expected).collect())


def test_label_propagation_cuts_few_edges_when_every_document_has_edges(spark):
    rng = random.Random(0)
    edges = [(a, a - a % 20 + rng.randrange(20)) for a in range(800) for _ in range(5)]
    sizes_df = table(
        spark, [(doc_id, rng.randint(50, 150)) for doc_id in range(800)], SIZED
    )
    rows = assign_shards(sizes_df, table(spark, edges, LINKS), 4, max_steps=4).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert_shards_balanced(rows, 4)
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.25 * len(edges)


def test_oversized_group_is_split_and_edge_case_rows_get_slots(spark):
    edge_case_rows = [
        (None, 10),
        (None, 10),
        (500, None),
        (501, -3),
        (502, 0),
        (7, 10),
        (503, 10),
        (503, 10),
    ]
    sizes_df = with_clashing_columns(
        table(spark, [*((doc_id, 10) for doc_id in range(300)), *edge_case_rows], SIZED)
    )
    edges_df = build_group_edges(sizes_df, when(col("doc_id") < 100, 1))
    edges_df = edges_df.union(
        table(
            spark, [(None, 1), (200, 200), (201, 9999), (500, 501), (500, 501)], LINKS
        )
    )
    assignments_df = assign_shards(
        sizes_df.withColumn("shard", lit("stale")), edges_df, 10, max_steps=2
    )
    rows = assignments_df.collect()
    assert_shards_balanced(rows, 10)
    assert len(rows) == 308 and {row.before for row in rows} == {"own before"}
    assert (
        max(Counter(row.shard for row in rows if row.doc_id in range(100)).values())
        >= 25
    )
    assert_native_plan(assignments_df)


def test_shared_corpus_colocates_duplicate_texts(spark, corpus, corpus_duck):
    rows = shard_assignment(spark, corpus).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert_shards_balanced(rows, 40)
    expected_sizes = corpus_duck.sql(
        "SELECT doc_id, strlen(text) + 16 FROM documents"
    ).fetchall()
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(expected_sizes)
    duplicate_groups = corpus_duck.sql(
        "SELECT list(doc_id) FROM documents GROUP BY text HAVING count(*) > 1"
    ).fetchall()
    assert sum(
        len({shard_by_doc[doc_id] for doc_id in group}) == 1
        for (group,) in duplicate_groups
    ) >= 0.95 * len(duplicate_groups)


def test_written_shards_contain_all_edge_case_rows_in_slot_order(spark, tmp_path):
    docs_df = with_clashing_columns(make_documents(spark, [], make_edge_case_rows()))
    output_dir = str(tmp_path / "shards")
    write_shards(
        docs_df,
        assign_shards(compute_document_sizes(docs_df), table(spark, [], LINKS), 3),
        output_dir,
    )
    written_df = spark.read.parquet(output_dir)
    rows = written_df.select(
        "*", "_metadata.file_name", "_metadata.row_index"
    ).collect()
    assert Counter(tuple(row)[:4] for row in rows) == Counter(make_edge_case_rows())
    rows.sort(key=lambda row: (row.shard, row.file_name, row.row_index))
    slots_in_file_order = [(row.shard, row.slot) for row in rows]
    assert slots_in_file_order == sorted(set(slots_in_file_order))
    assert_columns_preserved(written_df.drop("shard", "slot"), docs_df)


def test_empty_input_returns_no_assignments(spark):
    assert (
        assign_shards(table(spark, [], SIZED), table(spark, [], LINKS), 3).count() == 0
    )
