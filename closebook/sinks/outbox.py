"""Payload audit trail and delivery through a caller-supplied sender.

Payloads are persisted before delivery and always sent as stored. The audit and response tables are append-only and
partitioned by run date. Spark may retry a task, so a receiver can get a payload more than once, but always with the
same id.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, struct, substring

from closebook.functions.dates import date_of
from closebook.operators.skew import hint_merge_join
from closebook.sinks.tables import partition_path, read_partitions, read_table

ACCEPTED_CODE = 200
# Response code recorded when the sender raises an exception instead of returning a response.
NO_RESPONSE_CODE = 0
RESPONSE_TEXT_LIMIT = 1900

PAYLOAD_KEY = ("config_id", "created", "payload_id")
AUDIT_SCHEMA = (
    "payload_id string, config_id bigint, file_name string, type string, created timestamp_ntz, encrypted boolean, "
    "row_count int, body string, run_date date"
)
RESPONSE_SCHEMA = "payload_id string, attempt int, response_code int, response_text string, completed_at timestamp_ntz, run_date date"

Sender = Callable[[Mapping[str, Any]], tuple[int, str] | tuple[int, str, datetime]]
"""Runs on the executors. Receives ``payload_id``, ``config_id``, ``created``, ``attempt`` and ``body``, and returns the
response code and text, plus an optional completion time that defaults to the current time in UTC."""


def deliver_payloads(payloads: DataFrame, sender: Sender) -> DataFrame:
    """Return the ``sender`` response for each payload. Every action on the result sends them, so write it only once."""
    arrow_schema = pa.schema(
        {
            "payload_id": pa.string(),
            "attempt": pa.int32(),
            "response_code": pa.int32(),
            "response_text": pa.string(),
            "completed_at": pa.timestamp("us"),
            "run_date": pa.date32(),
        }
    )

    def send_payload(payload: Mapping[str, Any]) -> dict[str, Any]:
        try:
            code, text, *extra = sender(payload)
        except Exception as error:
            code, text, extra = NO_RESPONSE_CODE, f"{type(error).__name__}: {error}", []
        completed_at = extra[0] if extra else datetime.now(UTC).replace(tzinfo=None)
        response = (
            payload["payload_id"],
            payload["attempt"],
            code,
            text,
            completed_at,
            payload["created"].date(),
        )
        return dict(zip(arrow_schema.names, response))

    def send_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [send_payload(payload) for payload in batch.to_pylist()], arrow_schema
            )

    return payloads.select(
        "payload_id", "config_id", "created", "attempt", "body"
    ).mapInArrow(send_all, RESPONSE_SCHEMA)


def get_delivery_status(audit: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each audit row with its number of ``attempts`` and its latest response, if any."""
    text = substring("response_text", 1, RESPONSE_TEXT_LIMIT).alias(
        "response_description"
    )
    latest = F.max(
        struct(col("attempt").alias("attempts"), "completed_at", "response_code", text)
    )
    latest_responses = (
        responses.groupBy("payload_id")
        .agg(latest.alias("latest"))
        .select("payload_id", "latest.*")
    )
    return audit.join(hint_merge_join(latest_responses), "payload_id", "left").fillna(
        {"attempts": 0}
    )


def is_accepted() -> Column:
    """Return a null-safe predicate for payloads that the receiver has accepted."""
    return col("response_code").eqNullSafe(ACCEPTED_CODE)


@dataclass(frozen=True)
class Outbox:
    """The stored payloads and delivery responses of one extract.

    ``batch`` restricts the outbox to one batch, ``days`` to the given run dates, and ``due`` to the payloads
    listed in that DataFrame.
    """

    spark: SparkSession
    folder: str
    batch: int | None = None
    days: Sequence[date] | None = None
    due: DataFrame | None = None

    def on(self, run_dates: Sequence[date]) -> "Outbox":
        """Return an outbox restricted to ``run_dates``. Other partitions are neither listed nor read."""
        return replace(self, days=run_dates)

    def only(self, payload_keys: DataFrame) -> "Outbox":
        """Return an outbox restricted to the payloads whose ``PAYLOAD_KEY`` is in ``payload_keys``."""
        return replace(self, due=payload_keys).on(
            payload_keys.agg(collect_set(date_of("created"))).first()[0]
        )

    def audit(self) -> DataFrame:
        """Read the audit table, with one row per payload."""
        audit = self._read("audit", AUDIT_SCHEMA)
        return (
            audit
            if self.due is None
            else audit.join(hint_merge_join(self.due), "payload_id", "left_semi")
        )

    def answers(self) -> DataFrame:
        """Read the response table, with one row per delivery attempt."""
        return self._read("answers", RESPONSE_SCHEMA)

    def status(self) -> DataFrame:
        """Return the delivery status of each payload. See ``get_delivery_status``."""
        return get_delivery_status(self.audit(), self.answers())

    def record(self, payloads: DataFrame) -> None:
        """Append payloads to the audit table, skipping those already stored."""
        new_payloads = payloads.join(
            hint_merge_join(self.audit()), "payload_id", "left_anti"
        )
        self._append("audit", new_payloads.withColumn("run_date", date_of("created")))

    def send(self, sender: Sender, *, resend_accepted: bool = False) -> int:
        """Attempt each delivery once, skipping accepted payloads by default. Return the number of failures."""
        pending = self.status().where(lit(resend_accepted) | ~is_accepted())
        observation = Observation()
        responses = deliver_payloads(
            pending.withColumn("attempt", col("attempts") + 1), sender
        )
        self._append(
            "answers",
            responses.observe(observation, count_if(~is_accepted()).alias("failed")),
        )
        return observation.get["failed"]

    def send_until_accepted(self, sender: Sender, max_attempts: int) -> None:
        """Send the payloads that are not yet accepted, making up to ``max_attempts`` further attempts each."""
        for _ in range(max_attempts):
            if not self.send(sender):
                return

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}" + (
            "" if self.batch is None else f"/batch={self.batch}"
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        path = self._path(table)
        if self.days is None:
            return read_table(self.spark, path, schema)
        return read_partitions(
            self.spark,
            path,
            [partition_path(path, "run_date", day) for day in self.days],
            schema,
        )

    def _append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").partitionBy("run_date").parquet(self._path(table))
