"""Statistical models for account type classification, activity forecasting and amount outlier detection."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_set,
    concat,
    concat_ws,
    exp,
    floor,
    lit,
    log,
    log10,
    lower,
    regexp_extract_all,
    signum,
    sort_array,
    try_divide,
    when,
)

from closebook.analysis.trial_balance import REGULAR_PERIODS
from closebook.functions.dates import start_of_day
from closebook.functions.filters import ACCOUNT_TYPES, is_actual
from closebook.functions.money import (
    EXACT_TOTAL_TYPE,
    accounted_amount,
    period_activity,
)
from closebook.functions.text import or_empty
from closebook.operators.journals import get_posted_actual_lines
from closebook.operators.ranking import compute_median_and_mad
from closebook.sources.books import Source, open_books
from closebook.workspace import stage, stage_result

FEATURE_BUCKETS = 2**16
# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_SCALE_FACTOR = 1.4826
MIN_SPREAD = 0.000001
TREND_TOLERANCE = 0.00001

_LINE_KEY = ["je_header_id", "je_line_num"]
_ACCOUNT_KEY = ["ledger_id", "code_combination_id"]
_AMOUNT_SCALE_FACTOR = 10**8


def account_type_suggestion(
    spark: SparkSession, source: Source, train_before: str = "2024-10-01"
) -> DataFrame:
    """Predict an account type from the description, tax code and amount of each line outside the training set.

    A Naive Bayes model is trained on lines created before ``train_before`` whose account has a known type. Features
    are hashed, so the model size is fixed and scoring needs no shuffle. A prediction that differs from ``actual_type``
    indicates a possibly miscoded line.
    """
    books = open_books(spark, source)
    typed_accounts = books.accounts.where(col("account_type").isin(*ACCOUNT_TYPES))
    lines = books.journal_lines.join(
        typed_accounts.select(
            "code_combination_id", col("account_type").alias("actual_type")
        ),
        "code_combination_id",
        "left",
    )
    is_before_cutoff = (
        col("creation_date") < start_of_day(lit(train_before))
    ).eqNullSafe(True)
    is_training = col("actual_type").isNotNull() & is_before_cutoff
    classes = (
        lines.where(is_training).agg(sort_array(collect_set("actual_type"))).first()[0]
    )
    if not classes:
        null_predictions = lit(None).cast("string").alias("suggested_type"), lit(
            None
        ).cast("double").alias("confidence")
        return lines.select(*_LINE_KEY, "actual_type", *null_predictions)
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=FEATURE_BUCKETS, binary=True
    )
    featurized = hashing_tf.transform(lines.withColumn("clues", _feature_tokens()))
    label = array_position(lit(classes), col("actual_type")) - 1
    model = NaiveBayes(smoothing=0.1).fit(
        featurized.where(is_training).select("features", label.alias("label"))
    )
    return model.transform(featurized.where(~is_training)).select(
        *_LINE_KEY,
        "actual_type",
        lit(classes)[col("prediction").cast("int")].alias("suggested_type"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def _feature_tokens() -> Column:
    """Build tokens from the description words, the tax code, and the amount's sign and order of magnitude."""
    words = regexp_extract_all(lower(or_empty("description")), lit(r"\p{L}+"), lit(0))
    amount = accounted_amount()
    return concat(
        words,
        array(
            concat_ws(":", lit("#tax"), "tax_code"),
            concat_ws(":", lit("#side"), signum(amount).cast("int")),
            concat_ws(":", lit("#size"), floor(log10(F.abs(amount)))),
        ),
    )


def balance_trend_forecast(
    spark: SparkSession, source: Source, min_periods: int = 4
) -> DataFrame:
    """Fit a least-squares linear trend to each account's period activity and forecast the next period.

    Periods without rows are treated as missing, not zero. Amounts are summed as integers scaled by 10^8 and divided
    only at the end, because double precision would lose a small trend in a large account.
    """
    period_num = col("period_num")
    time = col("time")
    scaled_amount = col("units")
    activity = (
        open_books(spark, source)
        .gl_balances.where(
            is_actual()
            & col("period_year").isNotNull()
            & period_num.between(1, REGULAR_PERIODS)
        )
        .groupBy(
            *_ACCOUNT_KEY,
            (col("period_year").cast("bigint") * REGULAR_PERIODS + period_num).alias(
                "time"
            ),
        )
        .agg(
            F.sum(
                (period_activity() * _AMOUNT_SCALE_FACTOR).cast("decimal(28,0)")
            ).alias("units")
        )
    )
    count = F.count("*")
    scaled_covariance = count * F.sum(time * scaled_amount) - F.sum(time) * F.sum(
        scaled_amount
    )
    scaled_variance = count * F.sum(time * time) - F.sum(time) * F.sum(time)
    forecast_offset = count * (F.max(time) + 1) - F.sum(time)

    def divide_and_unscale(numerator: Column, denominator: Column) -> Column:
        value = try_divide(
            numerator.cast("double"), denominator.cast("double") * _AMOUNT_SCALE_FACTOR
        )
        return when(F.abs(value) < TREND_TOLERANCE, 0.0).otherwise(value)

    trends = activity.groupBy(*_ACCOUNT_KEY).agg(
        count.cast("int").alias("period_count"),
        divide_and_unscale(scaled_covariance, scaled_variance).alias("slope"),
        divide_and_unscale(
            F.sum(scaled_amount) * scaled_variance
            + scaled_covariance * forecast_offset,
            count * scaled_variance,
        ).alias("forecast"),
    )
    return trends.where(col("period_count") >= min_periods)


def unusual_journal_amounts(
    spark: SparkSession, source: Source, min_lines: int = 20, min_score: float = 3.5
) -> DataFrame:
    """Find posted lines that are unusually large for their account, by robust z-score of the log absolute amount."""
    amount = col("amount")
    nonzero_lines = (
        get_posted_actual_lines(open_books(spark, source))
        .where(amount != 0)
        .select(
            *_LINE_KEY,
            *_ACCOUNT_KEY,
            amount.cast(EXACT_TOTAL_TYPE),
            log(F.abs(amount)).alias("log_size"),
        )
    )
    return stage_result(
        spark,
        lambda: _find_amount_outliers(
            stage(nonzero_lines, "sized-lines"), min_lines, min_score
        ),
        "unusual",
    )


def _find_amount_outliers(
    lines: DataFrame, min_lines: int, min_score: float
) -> DataFrame:
    account_stats = compute_median_and_mad(
        lines, _ACCOUNT_KEY, "log_size", _LINE_KEY, min_rows=min_lines
    )
    score = (col("log_size") - col("centre")) / (MAD_SCALE_FACTOR * col("spread"))
    return (
        lines.join(
            stage(account_stats.where(col("spread") >= MIN_SPREAD), "usual-sizes"),
            _ACCOUNT_KEY,
        )
        .select(
            *_LINE_KEY,
            *_ACCOUNT_KEY,
            "amount",
            exp("centre").alias("typical_amount"),
            score.alias("score"),
        )
        .where(col("score") > min_score)
    )
