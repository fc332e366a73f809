"""Chargeback risk scoring for captured payments."""

from datetime import date, timedelta
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import start_of_day
from tillworks.operators.range_sums import RangeContribution, range_sums
from tillworks.plans.views import deduplicate_payments, is_attempt
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize_with_metrics, resolve_output_dir

SCORING_START = date(2024, 3, 1)
# Lookback window for counting recent declines on the same card.
DECLINE_LOOKBACK = timedelta(hours=1)


def chargeback_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = SCORING_START,
) -> DataFrame:
    """Train on labelled captures before ``start`` and predict the ``risk`` of each later capture.

    The model is a logistic regression, which is saved and then reloaded for scoring. If there are
    no labelled training examples, no model is trained and every risk is 0.5.
    """
    is_before_start = F.col("paid_at") < start_of_day(start)
    is_training_row = is_before_start & F.col("chargeback").isin(0, 1)
    captures, metrics = materialize_with_metrics(
        _build_capture_features(spark, data_dir), n_examples=F.count_if(is_training_row)
    )
    if not metrics["n_examples"]:
        return captures.filter(~is_before_start).select(
            "payment_id", F.lit(0.5).alias("risk"), "chargeback"
        )

    # Feature hashing needs no pass to index the categories, and handles nulls and unseen values.
    stages = [
        FeatureHasher(
            inputCols=list(_feature_columns()), outputCol="features", numFeatures=4096
        ),
        LogisticRegression(
            labelCol="chargeback", family="binomial", regParam=0.002, tol=1e-5
        ),
    ]
    model_path = (
        f"{resolve_output_dir(spark, out_dir)}/chargeback_models/{start}-{uuid4().hex}"
    )
    Pipeline(stages=stages).fit(captures.filter(is_training_row)).save(model_path)
    scored = PipelineModel.load(model_path).transform(captures.filter(~is_before_start))
    risk = vector_to_array("probability")[1]
    return scored.select("payment_id", risk.alias("risk"), "chargeback")


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions, which use only information available at payment time."""
    return {
        "method": F.col("pay_method"),
        "channel": F.col("channel"),
        "is_guest": F.col("account_id").isNull(),
        "ships_abroad": F.col("card_country") != F.col("ship_country"),
        "time_of_day": F.floor(F.hour("paid_at") / 4).cast("string"),
        "log_amount": F.log1p(F.greatest("amount_cents", F.lit(0))),
        "log_declines": F.log1p("recent_declines"),
    }


def _build_capture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_payments = read_table(spark, data_dir, "payments")
    attempts = deduplicate_payments(raw_payments).filter(is_attempt())
    has_card = F.col("card_ref").isNotNull()
    decline_range = RangeContribution(
        F.col("paid_at") + timedelta(microseconds=1),
        F.col("paid_at") + DECLINE_LOOKBACK,
        {"recent_declines": (F.col("kind") == "decline").cast("int")},
    )
    features = (feature.alias(name) for name, feature in _feature_columns().items())
    card_attempts = attempts.filter(has_card)
    sample = raw_payments.filter(has_card)
    return (
        range_sums(
            card_attempts,
            ["card_ref"],
            "paid_at",
            "payment_id",
            [decline_range],
            like=sample,
        )
        .unionByName(attempts.filter(~has_card).withColumn("recent_declines", F.lit(0)))
        .filter(F.col("kind") == "capture")
        .join(read_table(spark, data_dir, "purchases"), "purchase_id", "left")
        .select("payment_id", "paid_at", "chargeback", *features)
    )
