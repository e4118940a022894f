"""Columnar JSON payloads with a bounded row count and optional encryption.

A payload is ``{"aid", "type", "sid", "cid", "mode", ["bid",] "filedata"}``. ``filedata`` maps each label to the list
of that field's values. When encrypted, it is a hex string instead: a random 16-byte initialization vector, followed by
that JSON encrypted with AES-256 in CBC mode with PKCS5 padding.

Chunking and payload ids are deterministic: they depend only on the rows, not on their partitioning. Rebuilding the
payloads therefore gives the same ids for the same content, which lets the receiver deduplicate them.
"""

from dataclasses import dataclass, field
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    array_join,
    btrim,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    from_json,
    get,
    instr,
    least,
    left,
    length,
    lit,
    map_keys,
    map_values,
    pmod,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from closebook.functions.dates import date_of
from closebook.functions.filters import is_flag_set
from closebook.operators.skew import repartition_evenly
from closebook.sinks.locations import FILE_KEY, Locations, write_to_locations
from closebook.sinks.tables import overwrite_and_read
from closebook.workspace import stage_with_metrics

KEY_BYTES = 32
PLAIN_FILE_PREFIX = "J_"
ENCRYPTED_FILE_PREFIX = "EJ_"
CLIENT_ID_SUFFIX = "_API"
TRANSFER_MODE = "T"
# Rows are hashed into buckets of about this many payloads, and numbered only within a bucket.
_PAYLOADS_PER_BUCKET = 20


@dataclass(frozen=True)
class PayloadSettings:
    """Settings agreed with the receiver: its two ids, the encryption key and the maximum rows per payload."""

    aid: str = ""
    sid: str = ""
    key: bytes | None = field(default=None, repr=False)
    max_rows: int = 1000

    def __post_init__(self) -> None:
        if self.key is not None and (
            not isinstance(self.key, bytes) or len(self.key) != KEY_BYTES
        ):
            raise ValueError(f"The key must be exactly {KEY_BYTES} bytes.")
        if self.max_rows < 1:
            raise ValueError("A payload must hold at least one row.")


@dataclass(frozen=True)
class PayloadIndex:
    """A narrow index with one row per distinct payload digest, its number of ``copies`` and their total ``row_count``.

    Duplicate lines are valid and can produce identical payloads, which still need unique ids.
    """

    contents: DataFrame
    has_copies: bool
    days: tuple[date, ...]

    @classmethod
    def of(cls, payloads: DataFrame) -> "PayloadIndex":
        """Build the index from the stored output of ``build_payloads``, without reading the payload bodies."""
        grouped = payloads.groupBy(
            "config_id", "created", col("payload_id").alias("digest")
        )
        index_df, metrics = stage_with_metrics(
            grouped.agg(
                count("*").alias("copies"), F.sum("row_count").alias("row_count")
            ),
            "payload-index",
            repeated=count_if(col("copies") > 1),
            days=collect_set(date_of("created")),
        )
        return cls(index_df, metrics["repeated"] > 0, tuple(metrics["days"]))

    def ids(self) -> DataFrame:
        """Return one row per payload. ``payload_id`` is the ``digest``, salted with the copy number for duplicates."""
        numbered = self.contents.withColumn("copy", explode(sequence(lit(1), "copies")))
        salted_id = sha2(concat_ws("\n", "digest", "copy"), 256)
        return numbered.withColumn(
            "payload_id", when(col("copy") == 1, col("digest")).otherwise(salted_id)
        )

    def tell_apart(self, payloads: DataFrame) -> DataFrame:
        """Assign the indexed payloads their unique ``ids``. Only the bodies of duplicate payloads are shuffled."""
        if not self.has_copies:
            return payloads
        duplicate_ids = self.contents.where(col("copies") > 1).select(
            col("digest").alias("payload_id")
        )
        deduplicated = payloads.join(
            duplicate_ids, "payload_id", "left_semi"
        ).dropDuplicates(["payload_id"])
        ids = repartition_evenly(
            self.ids().where(col("copies") > 1).select("digest", "payload_id"),
            "payload_id",
        )
        copies = ids.join(
            deduplicated.withColumnRenamed("payload_id", "digest"), "digest"
        ).drop("digest")
        return payloads.join(duplicate_ids, "payload_id", "left_anti").unionByName(
            copies
        )


def build_payloads(
    records: DataFrame,
    headers: DataFrame,
    settings: PayloadSettings,
    *,
    series: str = "",
    with_batch_id: bool = False,
    rows_repeat: bool = False,
) -> DataFrame:
    """Convert the records of a ``TextLayout`` into one row per payload, using a content digest as the id.

    ``series`` is hashed into the ids to distinguish deliveries of one request that may contain identical rows.
    ``with_batch_id`` adds ``bid`` for journal requests that enable it. If ``headers`` has no ``record_count``, the
    records are counted in a separate pass that renders no fields, so their plaintext is never persisted.
    """
    if "record_count" not in headers.columns:
        headers = headers.join(
            records.groupBy("config_id").agg(count("*").alias("record_count")),
            "config_id",
        )
    outputs = headers.where(col("record_count") > 0).withColumn(
        "encrypted", is_flag_set("encrypt_flag")
    )
    outputs, metrics = stage_with_metrics(
        outputs, "payload-outputs", encrypted=count_if("encrypted")
    )
    if metrics["encrypted"] and settings.key is None:
        raise ValueError(
            f"{metrics['encrypted']} requests ask for encryption, but no key was given."
        )
    chunks = build_columnar_payloads(records, outputs, settings.max_rows, rows_repeat)
    envelopes = outputs.select(
        "config_id",
        "type",
        "encrypted",
        col("run_ts").alias("created"),
        payload_file_name(col("file_name")).alias("file_name"),
        lit(settings.aid).alias("aid"),
        lit(settings.sid).alias("sid"),
        client_id().alias("cid"),
        lit(TRANSFER_MODE).alias("mode"),
        when(
            lit(with_batch_id) & is_flag_set("batch_id_flag"),
            col("batch_id").cast("bigint"),
        ).alias("bid"),
    )
    return _with_encryption_key(chunks.join(envelopes, "config_id"), settings).select(
        _payload_id(series).alias("payload_id"),
        "config_id",
        "file_name",
        "type",
        "created",
        "encrypted",
        "row_count",
        _build_payload_body().alias("body"),
    )


def build_columnar_payloads(
    records: DataFrame, outputs: DataFrame, max_rows: int, rows_repeat: bool = False
) -> DataFrame:
    """Split each request's records into chunks of at most ``max_rows``, and transpose each into ``filedata``."""
    row_no = row_number().over(
        Window.partitionBy("config_id", "bucket").orderBy("order", "fields")
    )

    def to_json_member(label: Column, position: Column) -> Column:
        json_object = to_json(
            create_map(label, transform("rows", lambda row: trim(row.fields[position])))
        )
        return json_object.substr(lit(2), length(json_object) - 2)

    # Concatenate the JSON members as strings, because a map would reject a layout with duplicate labels.
    filedata = concat(
        lit("{"), array_join(transform("labels", to_json_member), ","), lit("}")
    )
    return (
        assign_buckets(records, outputs, max_rows, rows_repeat)
        .withColumn("row_no", row_no)
        .groupBy("config_id", "bucket", ceil(col("row_no") / max_rows))
        .agg(sort_array(collect_list(struct("row_no", "fields"))).alias("rows"))
        .join(outputs.select("config_id", "labels"), "config_id")
        .select(
            "config_id", size("rows").alias("row_count"), filedata.alias("filedata")
        )
    )


def assign_buckets(
    records: DataFrame, outputs: DataFrame, max_rows: int, rows_repeat: bool
) -> DataFrame:
    """Add a hash ``bucket``. With ``rows_repeat``, count duplicates and distribute them in chunks of ``max_rows``."""
    num_buckets = ceil(col("record_count") / (max_rows * _PAYLOADS_PER_BUCKET))
    bucket_counts = outputs.select("config_id", num_buckets.alias("buckets"))
    if not rows_repeat:
        return records.join(bucket_counts, "config_id").withColumn(
            "bucket", pmod(xxhash64("order"), "buckets")
        )
    remaining_count = explode(sequence("count", lit(1), lit(-max_rows)))
    return (
        records.groupBy("config_id", "order", "fields")
        .count()
        .join(bucket_counts, "config_id")
        .withColumn("left", remaining_count)
        .withColumn("bucket", pmod(xxhash64("order", "left"), "buckets"))
        .repartition("config_id", "bucket")
        .withColumn("copy", explode(sequence(lit(1), least("left", lit(max_rows)))))
    )


def client_id() -> Column:
    """Return the client id that identifies a config to the receiver."""
    return concat("config_code", lit(CLIENT_ID_SUFFIX))


def payload_file_name(text_file_name: Column) -> Column:
    """Return a request's payload file name: its text file name with the plain or encrypted prefix."""
    prefix = when(is_flag_set("encrypt_flag"), ENCRYPTED_FILE_PREFIX).otherwise(
        PLAIN_FILE_PREFIX
    )
    return concat(prefix, text_file_name)


def write_payload_files(
    payloads: DataFrame,
    headers: DataFrame,
    path: str,
    settings: PayloadSettings,
    locations: Locations | None = None,
) -> DataFrame:
    """Write one payload per line to each request's file, in ``locations`` if given and otherwise under ``path``.

    Returns the payloads read back and decoded, each with the digest that ``build_payloads`` assigned to it.
    """
    owned_df = headers.select(
        "config_id", payload_file_name(col("file_name")).alias("file_name")
    )
    bodies = payloads.select("body", *FILE_KEY)
    if locations:
        written = write_to_locations(bodies, owned_df, locations)
    else:
        written = overwrite_and_read(bodies, path, FILE_KEY, owned_df, "text")
    return (
        _with_encryption_key(decode_payloads(written, settings), settings)
        .withColumn("payload_id", _payload_id(""))
        .drop("key")
    )


def decode_payloads(payloads: DataFrame, settings: PayloadSettings) -> DataFrame:
    """Parse ``body`` into the envelope fields, an ``encrypted`` flag, and ``filedata`` as plaintext JSON."""
    envelope = from_json(
        "body",
        "aid string, type string, sid string, cid string, mode string, bid bigint",
    )
    body_tail = substr("body", instr("body", ',"filedata":') + len(',"filedata":'))
    content = col("content")
    is_encrypted = content.startswith('"')
    plaintext = aes_decrypt(
        unhex(btrim(content, lit('"'))), "key", lit("CBC"), lit("PKCS")
    ).cast("string")
    return (
        _with_encryption_key(payloads, settings)
        .withColumns(
            {"envelope": envelope, "content": left(body_tail, length(body_tail) - 1)}
        )
        .select(
            *payloads.drop("body").columns,
            "envelope.*",
            is_encrypted.alias("encrypted"),
            when(is_encrypted, plaintext).otherwise(content).alias("filedata"),
        )
    )


def explode_payload_rows(decoded_df: DataFrame) -> DataFrame:
    """Explode ``filedata`` into one row per record, with ``labels`` and ``fields`` array columns."""
    columns = map_values("filedata")
    rows = transform(
        get(columns, 0),
        lambda _, position: transform(columns, lambda values: values[position]),
    )
    return decoded_df.withColumn(
        "filedata", from_json("filedata", "map<string, array<string>>")
    ).select(
        *decoded_df.drop("filedata").columns,
        map_keys("filedata").alias("labels"),
        explode(rows).alias("fields"),
    )


def _with_encryption_key(df: DataFrame, settings: PayloadSettings) -> DataFrame:
    """Add the ``key`` column via a scalar subquery, because a literal would leak into query plans and event logs."""
    if settings.key is None:
        return df.withColumn("key", lit(None).cast("binary"))
    return df.withColumn(
        "key",
        df.sparkSession.createDataFrame(pa.table({"key": [settings.key]})).scalar(),
    )


def _payload_id(series: str) -> Column:
    """Return the content digest. Encrypted payloads also hash the key, so the id cannot confirm a guessed plaintext."""
    secret = when(col("encrypted"), F.hex("key"))
    parts = ("config_id", "file_name", "aid", "sid", lit(series), "filedata")
    return sha2(concat_ws("\n", secret, *parts), 256)


def _build_payload_body() -> Column:
    envelope = to_json(
        struct("aid", "type", "sid", "cid", "mode", "bid"), {"ignoreNullFields": "true"}
    )
    ciphertext = aes_encrypt(
        col("filedata").cast("binary"), "key", lit("CBC"), lit("PKCS")
    )
    content = when(
        col("encrypted"), concat(lit('"'), F.hex(ciphertext), lit('"'))
    ).otherwise(col("filedata"))
    return concat(
        left(envelope, length(envelope) - 1), lit(',"filedata":'), content, lit("}")
    )
