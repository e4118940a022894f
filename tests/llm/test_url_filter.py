"""Tests for URL filtering against Python and SQL reference implementations. All hosts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from closebook.llm.bloom_cascade import MAX_BYTES, BloomCascade
from closebook.llm.queries import URL_RULES, url_verdicts
from closebook.llm.url_filter import classify_urls, create_rules_table
from closebook.sql_specs import load_sql_spec
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_native_plan,
    lower,
    get_physical_plan,
    table,
    with_clashing_columns,
)
from tests.shared_tables import assert_matches_sql

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"


def compute_reference_verdict(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if (host == domain or host.endswith(f".{domain}"))
        and path.startswith(path_prefix)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(0, 30_000, 1, 2).select(
        "id", col("id").cast("string").alias("key")
    )
    members_df = universe_df.where("id % 100 = 0")
    cascade = BloomCascade.build(members_df, universe_df)
    assert (
        universe_df.where(
            cascade.contains(col("key")) != (col("id") % 100 == 0)
        ).count()
        == 0
    )
    assert (
        len(cascade.levels) > 2
        and 8 * sum(len(level.words) for level in cascade.levels) < 4 * 300
    )
    with pytest.raises(ValueError, match="max_bytes"):
        BloomCascade.build(members_df, universe_df, max_bytes=100)


@pytest.mark.parametrize("max_bytes, joins", [(MAX_BYTES, False), (0, True)])
def test_verdicts_match_reference_and_use_join_only_above_max_bytes(
    spark, max_bytes, joins
):
    rng = random.Random(0)
    rules = [*URL_RULES, ("block", "a.org", ""), ("allow", "a.org", "")]
    rules += [("allow", "b.a.org", "/"), ("block", "org", "/en/x")]
    hosts = ["com", "WWW.Example.COM", "x.example.com", "badexample.com"]
    hosts += ["É.net", "b.a.org", "a.org", "a.com:80", ".com"]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/en/x?q=/fr/",
        "/es/#top",
        "?to=/es/",
        "/fr/http://a.org/",
        "/es/\n",
    ]
    urls = [f"https://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(600)]
    urls += [
        None,
        "",
        "example.com/en/",
        "://",
        "x:///en/",
        f"http://{'a.' * 50_000}net/es/{'b' * 100_000}",
    ]
    pages_df = with_clashing_columns(table(spark, [(None, url) for url in urls], PAGES))
    rules_df = table(
        spark,
        [*rules, ("block", None, "/"), (None, "com", "/"), ("block", "A.ORG", None)],
        RULES,
    )
    classified_df = classify_urls(
        pages_df.withColumns({"host": lit(1), "rule": lit(2)}),
        rules_df,
        max_bytes=max_bytes,
    )
    actual_rows = classified_df.select(
        "url", "host", "path", "rule", "verdict"
    ).collect()
    assert Counter(map(tuple, actual_rows)) == Counter(
        compute_reference_verdict(url, rules) for url in urls
    )
    assert_columns_preserved(
        classified_df.drop("host", "path", "rule", "verdict"), pages_df
    )
    assert_native_plan(classified_df)
    assert ("Join" in get_physical_plan(classified_df)) == joins


def test_verdicts_match_sql_spec_on_shared_corpus(spark, corpus, corpus_duck):
    assert_matches_sql(
        url_verdicts(spark, corpus), corpus_duck, load_sql_spec("url_verdicts")
    )


def test_handles_empty_inputs_and_rejects_malformed_rules(spark):
    pages_df = table(spark, [(1, "http://a.com/")], PAGES)
    assert (
        classify_urls(
            table(spark, [], PAGES), create_rules_table(spark, URL_RULES)
        ).count()
        == 0
    )
    assert classify_urls(pages_df, table(spark, [], RULES), default="block").first()[
        -2:
    ] == (None, "block")
    with pytest.raises(ValueError, match="comen"):
        classify_urls(pages_df, create_rules_table(spark, [("block", "com", "en")]))
