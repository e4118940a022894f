"""Allow or block URLs by host and path rules, using only built-in Spark functions on the rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from closebook.llm.bloom_cascade import MAX_BYTES, BloomCascade, CascadeTooLargeError
from closebook.llm.expressions import ascii_lower, bind_once
from closebook.workspace import stage, stage_with_metrics

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, its best matching ``rule``, and its ``verdict``.

    ``rules`` has a ``verdict``, a ``host`` and a ``path``. A rule matches its host and all subdomains if its path is
    a prefix of the URL's path. The longest rule wins, ties go to the longer host, and block overrides allow for the
    same rule. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Duplicate rows are preserved.
    A rule with a null or empty path matches every path. One without a host or verdict is ignored; any other malformed
    rule raises a ValueError.

    Each combination of host suffix and path prefix that could equal a rule is a lookup key. One Bloom filter cascade
    separates rule keys from all other keys in ``pages``, and a second separates block rules from allow rules, so no
    join is needed. ``pages`` must not change between building and applying the cascades. If a cascade would exceed
    ``max_bytes``, this falls back to a join, with the same verdicts.
    """
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    usable_rules = rules.where((host != "") & col("verdict").isNotNull())
    keyed_rules, metrics = stage_with_metrics(
        usable_rules.select(
            "verdict",
            host.alias("host"),
            path.alias("path"),
            concat(host, path).alias("key"),
        ),
        "url-rules",
        labels=collect_set(size(split("host", r"\."))),
        lengths=collect_set(length("path")),
        malformed=F.min(when(_is_malformed_rule(), col("key"))),
    )
    if metrics["malformed"]:
        raise ValueError(
            f"Rule {metrics['malformed']} needs allow or block, a bare host, and a path from '/'."
        )
    keys = _keys(sorted(metrics["labels"]), sorted(metrics["lengths"]))
    parsed_pages = pages.withColumns({"host": _extract_host(), "path": _path()})
    try:
        rule_cascade = BloomCascade.build(
            keyed_rules, pages.select(explode(keys).alias("key")), max_bytes
        )
        block_cascade = BloomCascade.build(
            keyed_rules.where(col("verdict") == BLOCK), keyed_rules, max_bytes
        )
    except CascadeTooLargeError:
        return _join_rules(parsed_pages, keys, keyed_rules, default)
    longest_match = aggregate(
        F.filter(keys, rule_cascade.contains),
        lit(None).cast("string"),
        lambda acc, key: when(length(acc) > length(key), acc).otherwise(key),
    )
    rule = col("rule")
    verdict = (
        when(rule.isNull(), default)
        .when(block_cascade.contains(rule), BLOCK)
        .otherwise(ALLOW)
    )
    return parsed_pages.withColumn("rule", longest_match).withColumn("verdict", verdict)


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short, non-empty list of ``(verdict, host, path)``. Read long lists from files."""
    rows = (struct(*(lit(value).cast("string") for value in rule)) for rule in rules)
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(array(*rows)))
        .toDF("verdict", "host", "path")
    )


def _join_rules(
    pages: DataFrame, keys: Column, keyed_rules: DataFrame, default: str
) -> DataFrame:
    """Add ``rule`` and ``verdict`` using joins. Each distinct key array is resolved once for all pages sharing it."""
    lookups = (
        pages.select(keys.alias("keys"))
        .distinct()
        .select("keys", posexplode("keys").alias("key_no", "key"))
    )
    precedence = struct(
        length("key"), "key_no", col("verdict") == BLOCK, "key", "verdict"
    )
    best_matches = stage(
        lookups.join(keyed_rules, "key")
        .groupBy("keys")
        .agg(F.max(precedence).alias("best")),
        "deciding-rules",
    )
    joined = pages.select(keys.alias("keys"), struct("*").alias("row")).join(
        best_matches, "keys", "left"
    )
    verdict = coalesce("best.verdict", lit(default))
    classified_row = (
        col("row").withField("rule", col("best.key")).withField("verdict", verdict)
    )
    return joined.select(classified_row.alias("row")).select("row.*")


def _extract_host() -> Column:
    return bind_once(
        regexp_extract(coalesce("url", lit("")), _URL_PATTERN, 1), ascii_lower
    )


def _path() -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PATTERN, 2)


def _is_malformed_rule() -> Column:
    return (
        ~col("verdict").isin(ALLOW, BLOCK)
        | col("host").contains("/")
        | col("path").rlike("^[^/]")
    )


def _keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Return a URL's lookup keys, shorter hosts first.

    Only host label counts and path lengths that occur in the rules are used, so long URLs do not produce more keys.
    """

    def build_keys(url: Column) -> Column:
        counts, lengths = (
            lit(values).cast("array<int>") for values in (label_counts, path_lengths)
        )
        hosts = array_distinct(
            transform(
                counts, lambda n: call_function("substring_index", url.host, dot, -n)
            )
        )
        paths = array_distinct(transform(lengths, lambda n: left(url.path, n)))
        return flatten(
            transform(
                hosts, lambda host: transform(paths, lambda path: concat(host, path))
            )
        )

    dot = lit(".")
    return bind_once(
        struct(_extract_host().alias("host"), _path().alias("path")), build_keys
    )
