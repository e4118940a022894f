"""Convert raw documents to packed training sequences using the ``closebook.llm`` operators.

Each stage takes a session, the previous stage's output and the corpus folder. All stages but the last preserve the
input columns. Null text is treated as empty, and every stage accepts an empty table.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from closebook import build_session
from closebook.llm import queries
from closebook.llm.line_dedup import drop_common_lines
from closebook.llm.mixing import assign_cyclic_weights, mix_documents
from closebook.llm.simhash import drop_near_duplicates
from closebook.llm.toxicity import drop_toxic
from closebook.workspace import scratch_scope, stage_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels. Rows are scored independently."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in many documents. All rows are kept, even if their text becomes empty."""
    return _recompute_n_chars(
        drop_common_lines(
            docs, min_docs=queries.COMMON_LINE_MIN_DOCS, with_counts=False
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to give each source its target share of words. Copies keep the original ID.

    A null source is treated like any other source, and documents with no words are dropped.
    """
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return _recompute_n_chars(
        mix_documents(docs, weights, max_epochs=queries.MAX_EPOCHS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks into sequences. The ``copy`` column distinguishes copies of a document."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final result is kept in the shared folder."""
    return stage_result(spark, partial(_run_all_stages, spark, sf_dir), "packed-corpus")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        _run_all_stages(spark, args.corpus).write.parquet(args.output)


def _run_all_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each intermediate result as Parquet for the next stage to read."""
    docs, (*upstream_stages, (_, final_stage_fn)) = (
        queries.read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    for name, stage_fn in upstream_stages:
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir), name)
    return final_stage_fn(spark, docs, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, because the text may have changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
