"""Near-duplicate document detection with SimHash."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lower, lpad, struct
from xxhash import xxh64_intdigest

from closebook.llm.batches import (
    Words,
    get_chunk_slices,
    concat_ranges,
    get_string_buffers,
)
from closebook.llm.components import connected_components
from closebook.llm.expressions import row_key
from closebook.llm.pigeonring import find_spanning_edges
from closebook.operators.skew import skew_safe_aggregate
from closebook.session import add_package_to_worker_path
from closebook.workspace import stage

HASH_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (smallest id in its connected component).

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. Fingerprints are deduplicated
    before the search, so exact duplicates cost a single entry. Texts without words all have fingerprint zero. Duplicate
    rows and rows with a null id each produce an output row; ``component_id`` is null only if no member has an id.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "key.doc_id",
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the full row with the smallest id in each near-duplicate group, exactly once even if it is duplicated."""
    canonical_keys = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .where("key = keeper")
        .select("key")
    )
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.join(stage(canonical_keys, "keepers"), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def simhash_fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased first. Every occurrence of a shingle counts, and a text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    add_package_to_worker_path(SparkSession.active())

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts[chunk], shingle_words)
                    for chunk in get_chunk_slices(texts)
                ]
            )
        )

    return simhash(text)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, its fingerprint (``bits``), and the key of its group's canonical row (``keeper``)."""
    fingerprint = simhash_fingerprint(col("text"), shingle_words)
    fingerprints = stage(
        docs.select(row_key().alias("key"), fingerprint.alias("bits")), "fingerprints"
    )
    sort_key = struct(col("key.doc_id").isNull().alias("nameless"), "key")
    distinct_fingerprints = stage(
        fingerprints.groupBy("bits").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "bits")
    members = stage(
        distinct_fingerprints.join(components, "bits", "left").withColumn(
            "root", coalesce("root", "bits")
        ),
        "members",
    )
    canonical_keys = members.join(
        skew_safe_aggregate(members, ["root"], keeper=F.min("first")["key"]), "root"
    )
    return fingerprints.join(canonical_keys.select("bits", "keeper"), "bits")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    word_buffer, offsets = get_string_buffers(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    shingle_widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_widths + 1, 0)
    shingle_starts = concat_ranges(words.starts, shingle_counts)
    spans = zip(
        offsets[shingle_starts].data,
        (offsets[shingle_starts + np.repeat(shingle_widths, shingle_counts)] - 1).data,
        strict=True,
    )
    hashes = np.fromiter(
        (xxh64_intdigest(word_buffer[start:end], HASH_SEED) for start, end in spans),
        "<u8",
        len(shingle_starts),
    )
    # Deriving bit counts from per-text byte histograms takes 8 passes over the hashes instead of 64.
    histogram_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(
            histogram_offsets + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )
