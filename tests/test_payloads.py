"""Tests for JSON payload format, size limits, IDs and encryption."""

import json
import re
import shutil
import subprocess
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, lit

from closebook.extracts.journal import INCREMENTAL_JOURNAL, JOURNAL
from closebook.extracts.payables import AP_TRANSACTIONS
from closebook.plans.destinations import JSON
from closebook.plans.exports import encrypted_payload_export, json_payload_export
from closebook.plans.marks import open_window
from closebook.plans.publishing import publish_payloads
from closebook.plans.run import start_run
from closebook.sinks.payloads import (
    PayloadSettings,
    build_payloads,
    assign_buckets,
    explode_payload_rows,
)
from tests.ledger_data import (
    make_balance,
    config,
    header,
    line,
    make_payable,
    make_displayed_segment,
    make_segment_value,
    values,
)

# Dummy encryption key, for tests only.
KEY = b"made-up-key-for-the-tests-only-!"
DESCRIPTION = [
    dict(column_name="l.description", column_label='say "what"', display_yn="Y")
]


def read_payload_bodies(output_dir):
    part_files = Path(output_dir).glob("*/json/files/*/*/part-*")
    return [
        body
        for path in part_files
        for body in path.read_text(encoding="utf-8").split("\n")
        if body
    ]


def test_payloads_are_valid_json_with_aligned_columns_after_rerun(spark, books, output):
    descriptions = ['a "quote" \\ 😀', None, '"},"filedata":{', " tab\there\x01 "]
    source = books(
        extract_configs=[
            config(
                "GLTRANS", output_type="JSON", extras=DESCRIPTION, incremental_flag="Y"
            )
        ],
        journal_headers=[header(1)],
        journal_lines=[
            line(1, line_num, line_num, description=text)
            for line_num, text in enumerate(descriptions)
        ],
    )
    for _ in range(2):
        exported_df = json_payload_export(
            spark, source, output, PayloadSettings("app", "system")
        )
    (payload,) = map(json.loads, read_payload_bodies(output))
    columns = payload.pop("filedata")
    expected = ['a "quote" \\ 😀', "", '"},"filedata":{', "tab here\x01"]
    assert payload == {
        "aid": "app",
        "type": "GLTRAN",
        "sid": "system",
        "cid": "close_1_API",
        "mode": "T",
    }
    assert (columns["ccy2amt"], columns['say "what"']) == (
        [".00", "1.00", "2.00", "3.00"],
        expected,
    )
    assert [
        fields.split("\t")[-1] for fields in values(exported_df, "fields")
    ] == expected
    audit_df = spark.read.parquet(f"{output}/GLTRAN_incremental/json/audit")
    assert values(audit_df, "payload_id", "body") == [
        (values(exported_df, "payload_id")[0], *read_payload_bodies(output))
    ]


def test_identical_payloads_get_unique_ids_and_keep_duplicate_labels(spark, books):
    source = books(
        extract_configs=[
            config(
                "GLTRANS",
                output_type="JSON",
                layout=[
                    make_displayed_segment(1, "key"),
                    make_displayed_segment(2, "key"),
                ],
            )
        ],
        journal_headers=[header(1)],
        journal_lines=[line(1, line_num) for line_num in range(200)],
    )
    rows = json_payload_export(
        spark, source, settings=PayloadSettings(max_rows=3)
    ).collect()
    row_counts = Counter(row.payload_id for row in rows).values()
    assert (sum(row_counts), max(row_counts)) == (200, 3)
    assert {(row.labels[:8], row.fields[:8]) for row in rows} == {
        ("key\tkey\t", "01\t1000\t")
    }


def test_duplicate_rows_are_distributed_across_buckets_without_loss(
    spark, books, output
):
    source = books(
        extract_configs=[config("AP", output_type="JSON")],
        ap_records=[make_payable(5)] * 1001,
    )
    run = start_run(spark, source, output, AP_TRANSACTIONS, publishes=True)
    records_df, headings_df = AP_TRANSACTIONS.rendered(run.inputs(AP_TRANSACTIONS))
    bucketed_df = assign_buckets(
        records_df,
        headings_df.withColumn("record_count", lit(1001)),
        max_rows=5,
        rows_repeat=True,
    )
    assert max(Counter(values(bucketed_df, "bucket")).values()) < 200
    published_df = explode_payload_rows(
        publish_payloads(run, AP_TRANSACTIONS, PayloadSettings(max_rows=5))
    )
    row_counts = Counter(values(published_df, "payload_id"))
    assert row_counts == dict(
        values(
            spark.read.parquet(f"{output}/APTRAN/json/audit"), "payload_id", "row_count"
        )
    )
    assert (row_counts.total(), max(row_counts.values())) == (1001, 5)


def test_journal_payloads_avoid_count_pass_and_body_shuffle(spark, books, capsys):
    source = books(
        extract_configs=[config("GLTRANS")],
        journal_headers=[header(1)],
        journal_lines=[line(1)],
    )
    window = open_window(
        start_run(spark, source, None, INCREMENTAL_JOURNAL), INCREMENTAL_JOURNAL, JSON
    )
    records_df, headings_df = INCREMENTAL_JOURNAL.rendered(window.inputs)
    failing_df = records_df.where(assert_true(col("order.je_line_num") < 0).isNull())
    build_payloads(failing_df, headings_df, PayloadSettings()).explain("formatted")
    assert values(headings_df, "record_count") == [1]
    assert not re.findall(
        r"Exchange\nInput .*(filedata|body)#", capsys.readouterr().out
    )


def test_ids_are_independent_of_partitioning_and_plans_do_not_leak_key(
    spark, books, configure, capsys
):
    source = books(
        extract_configs=[config("GLTRANS", encrypt_flag="Y")],
        journal_headers=[header(1)],
        journal_lines=[line(1, line_num, line_num) for line_num in range(150)],
    )
    inputs = start_run(spark, source, None, JOURNAL).inputs(JOURNAL)
    results = []
    for num_partitions in ("2", "7"):
        configure(
            {
                "spark.sql.shuffle.partitions": num_partitions,
                "spark.sql.adaptive.enabled": "false",
            }
        )
        payloads_df = build_payloads(
            *JOURNAL.rendered(inputs), PayloadSettings(key=KEY, max_rows=2)
        )
        results.append(dict(values(payloads_df, "payload_id", "body")))
        payloads_df.explain("extended")
    assert results[0].keys() == results[1].keys()
    assert not set(results[0].values()) & set(results[1].values())
    plans = capsys.readouterr().out.lower()
    assert KEY.hex() not in plans and KEY.decode() not in plans


def test_encrypted_files_contain_only_ciphertext_and_round_trip(spark, books, output):
    source = books(
        segment_values=[make_segment_value("1000", "Confidential")],
        extract_configs=[config("GLBAL", output_type="JSON", encrypt_flag="Y")],
        gl_balances=[make_balance(5)],
    )
    (row,) = encrypted_payload_export(
        spark, source, output, PayloadSettings(key=KEY)
    ).collect()
    assert row.file_name.startswith("EJ_GLBALS_") and "\tConfidential\t" in row.fields
    (body,) = read_payload_bodies(output)
    ciphertext = bytes.fromhex(json.loads(body)["filedata"])
    assert len(ciphertext) % 16 == 0 and b"Confidential" not in ciphertext
    assert values(
        spark.read.parquet(f"{output}/GLBALS/json/audit"), "payload_id", "body"
    ) == [(row.payload_id, body)]


@pytest.mark.skipif(not shutil.which("openssl"), reason="needs the openssl command")
def test_payload_can_be_decrypted_with_openssl(spark, books, output):
    source = books(
        extract_configs=[config("GLBAL", output_type="JSON", encrypt_flag="Y")],
        gl_balances=[make_balance(5)],
    )
    encrypted_payload_export(spark, source, output, PayloadSettings(key=KEY))
    ciphertext = bytes.fromhex(json.loads(read_payload_bodies(output)[0])["filedata"])
    command = [
        "openssl",
        "enc",
        "-d",
        "-aes-256-cbc",
        "-K",
        KEY.hex(),
        "-iv",
        ciphertext[:16].hex(),
    ]
    plaintext = subprocess.run(
        command, input=ciphertext[16:], capture_output=True, check=True
    ).stdout
    assert json.loads(plaintext)["ccy1amt"] == ["5.50"]


def test_rejects_missing_or_short_key(spark, books, output):
    with pytest.raises(ValueError, match="32 bytes"):
        PayloadSettings(key=KEY[:16])
    with pytest.raises(ValueError, match="need a key"):
        encrypted_payload_export(spark, books(), output)
    assert KEY.decode() not in repr(PayloadSettings(key=KEY))
