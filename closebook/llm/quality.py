"""Quality filtering with statistically calibrated cutoffs, based on "Learn then Test" (Angelopoulos et al., 2021).

A third of the labelled texts are used to build a grid of candidate cutoffs per stratum: each rule's mean over good
documents plus a decreasing number of standard deviations. The other two thirds are a holdout set, on which each
candidate is evaluated with an exact binomial test. Uses only built-in Spark functions (no UDFs).
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    length,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    stddev_pop,
    when,
    xxhash64,
    zip_with,
)

from closebook.llm.binomial import binomial_p_value
from closebook.llm.expressions import (
    NON_WHITESPACE_PATTERN,
    bind_once,
    text_or_empty,
    words,
)
from closebook.workspace import stage, stage_with_metrics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Candidate cutoffs in standard deviations above the mean of good documents, from most lenient to strictest.
CUTOFF_GRID = (
    64.0,
    48.0,
    32.0,
    24.0,
    20.0,
    16.0,
    12.0,
    10.0,
    8.0,
    6.0,
    5.0,
    4.0,
    3.0,
    2.5,
    2.0,
)
# Lower bound on the standard deviation, so a metric that is constant across good documents still has some tolerance.
MIN_SPREAD = 0.01
_WINDOW_WORDS = 3


def default_rules() -> dict[str, Column]:
    """Return the default metrics over the ``compute_text_signals`` columns. Higher values mean lower quality."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "symbols": ratio("n_symbols", "n_words"),
        "capitals": ratio("n_capitals", "word_chars"),
        "non_letters": ratio("n_non_letters", "word_chars"),
        "repeated_lines": ratio("n_dup_lines", "n_lines"),
        "repeated_words": ratio("n_repeat_words", "n_words"),
        "long_words": ratio("word_chars", "n_words"),
        "short_words": -ratio("word_chars", "n_words"),
    }


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column,
    *,
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each row's ``compute_text_signals`` columns, the names of its ``failed_rules``, and a ``kept`` flag.

    ``labels`` has a ``doc_id`` and a ``label`` (1 for good, 0 for bad). See ``calibrate_cutoffs`` for the statistical
    guarantee. A document without words fails the base rules. Null is treated as a regular stratum, and duplicate rows
    and rows with a null id are each evaluated.
    """
    rules = rules or default_rules()
    signals = stage(compute_text_signals(docs, stratum), "quality-signals")
    cutoffs = calibrate_cutoffs(
        signals, labels, rules, max_false_rejection, error_probability
    )
    return apply_cutoffs(signals, cutoffs, rules)


def compute_text_signals(docs: DataFrame, stratum: Column) -> DataFrame:
    """Compute full-text counts in one pass without a shuffle. ``base_failed`` flags too short or repetitive texts."""
    text = col("text")
    word_array = col("words")
    lines = col("lines")
    tokenized = docs.select(
        "doc_id", stratum.alias("stratum"), text_or_empty().alias("text")
    ).withColumns(
        {
            "words": words(text),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size(word_array),
        "word_chars": length(array_join(word_array, "")),
        "n_symbols": _count_chars_outside_class(text, "[^#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(word_array) > _WINDOW_WORDS, _count_repeated_words(word_array)
        ).otherwise(0),
        "n_lines": size(lines),
        "n_capitals": _count_chars_outside_class(text, r"\P{Lu}"),
        "n_non_letters": _count_chars_outside_class(text, r"[\p{L}\p{M}\s]"),
    }
    signals = tokenized.select(
        "doc_id",
        "stratum",
        xxhash64(text).alias("text_hash"),
        *(value.cast("long").alias(name) for name, value in counts.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return signals.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, Column],
    max_false_rejection: float,
    error_probability: float,
) -> DataFrame:
    """Return the ``cutoffs`` for each ``stratum``, in ``rules`` order, with their holdout counts and ``p_value``.

    With probability at least ``1 - error_probability``, in every stratum the combined rules reject at most
    ``max_false_rejection`` of the good texts that pass the base rules. The error probability is split across strata
    (Bonferroni correction), and each stratum's candidates are tested in a fixed sequence until one fails. The passing
    candidate with the fewest holdout errors is selected, with ties going to the most lenient. A stratum with too few
    labels for any candidate to pass is omitted.

    Texts are deduplicated, since duplicates are not independent samples. Null labels are ignored, and a text with
    conflicting labels is treated as good.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability < 1):
        raise ValueError("Both rates must lie between 0 and 1.")
    is_good = col("good")
    measures = col("measures")
    valid_labels = (
        labels.select("doc_id", (col("label").cast("int") == 1).alias("good"))
        .dropna()
        .distinct()
    )
    eligible = signals.where(~col("base_failed")).withColumn(
        "measures", _measure_array(rules)
    )
    texts = (
        eligible.join(valid_labels, "doc_id")
        .groupBy("stratum", "text_hash", "measures")
        .agg(F.max(is_good).alias("good"))
    )
    texts = stage(texts, "labelled-texts")
    is_train = pmod("text_hash", lit(3)) == 0
    rule_indices = range(len(rules))
    stratum_stats = texts.where(is_train & is_good).groupBy("stratum")
    stratum_stats = stratum_stats.agg(
        array(*(avg(measures[i]) for i in rule_indices)).alias("means"),
        array(
            *(greatest(stddev_pop(measures[i]), lit(MIN_SPREAD)) for i in rule_indices)
        ).alias("spreads"),
    )
    stratum_stats, metrics = stage_with_metrics(
        stratum_stats, "quality-profiles", strata=count("*")
    )
    cutoffs = zip_with(
        "means", "spreads", lambda mean, stddev: mean + stddev * col("rung")
    )
    candidates = stratum_stats.withColumn(
        "rung", explode(lit(list(CUTOFF_GRID)))
    ).withColumn("cutoffs", cutoffs)
    is_rejected = array_contains(_exceeds_cutoffs(measures), True)
    holdout_results = _join_strata(texts.where(~is_train), candidates, "inner").groupBy(
        "stratum", "rung", "cutoffs"
    )
    holdout_results = holdout_results.agg(
        count_if(is_good).alias("good_texts"),
        count_if(is_good & is_rejected).alias("good_rejected"),
        count_if(~is_good & ~is_rejected).alias("bad_kept"),
    ).withColumn(
        "p_value",
        binomial_p_value(col("good_rejected"), col("good_texts"), max_false_rejection),
    )
    stratum_window = Window.partitionBy("stratum")
    tested = holdout_results.withColumn(
        "worst_so_far", F.max("p_value").over(stratum_window.orderBy(desc("rung")))
    )
    passed = tested.where(
        col("worst_so_far") <= error_probability / max(metrics["strata"], 1)
    )
    rank = row_number().over(
        stratum_window.orderBy(col("good_rejected") + col("bad_kept"), desc("rung"))
    )
    return stage(
        passed.withColumn("merit", rank)
        .where("merit = 1")
        .drop("merit", "worst_so_far"),
        "quality-cutoffs",
    )


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. A metric passes if it is at most its cutoff or its stratum has no cutoffs."""
    failed_names = zip_with(
        _exceeds_cutoffs(_measure_array(rules)),
        lit(list(rules)),
        lambda failed, name: when(failed, name),
    )
    evaluated = _join_strata(signals, cutoffs.select("stratum", "cutoffs"), "left")
    evaluated = evaluated.withColumn(
        "failed_rules", coalesce(array_compact(failed_names), array())
    ).drop("cutoffs")
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def _measure_array(rules: Mapping[str, Column]) -> Column:
    return array(*(measure.cast("double") for measure in rules.values()))


def _exceeds_cutoffs(measures: Column) -> Column:
    return zip_with(
        measures,
        "cutoffs",
        lambda measure, cutoff: coalesce(measure > cutoff, lit(False)),
    )


def _join_strata(df: DataFrame, stratum_df: DataFrame, how: str) -> DataFrame:
    right = stratum_df.withColumnRenamed("stratum", "its_stratum")
    return df.join(right, col("stratum").eqNullSafe(col("its_stratum")), how).drop(
        "its_stratum"
    )


def _count_chars_outside_class(text: Column, char_class: str) -> Column:
    """Count the characters that do not match a regex character class."""
    return length(regexp_replace(text, f"{char_class}++", ""))


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting the n-grams makes duplicates adjacent."""
    num_ngrams = size(word_array) - (_WINDOW_WORDS - 1)
    offsets = range(_WINDOW_WORDS)
    shifted = [
        F.slice(word_array, offset + 1, num_ngrams).alias(f"word_{offset}")
        for offset in offsets
    ]
    ngrams = sort_array(
        arrays_zip(*shifted, sequence(lit(1), num_ngrams).alias("start"))
    )

    def get_duplicate_positions(left: Column, right: Column) -> Column:
        is_equal = lit(True)
        for offset in reversed(offsets):
            is_equal &= left[f"word_{offset}"] == right[f"word_{offset}"]
        return when(
            is_equal,
            array(
                *(
                    ngram["start"] + offset
                    for ngram in (left, right)
                    for offset in offsets
                )
            ),
        )

    positions = bind_once(
        ngrams,
        lambda ordered: zip_with(
            ordered, F.slice(ordered, 2, num_ngrams), get_duplicate_positions
        ),
    )
    return size(array_distinct(flatten(array_compact(positions))))
