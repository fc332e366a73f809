"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import day_of
from tillworks.plans.views import read_account_purchases
from tillworks.sources.workspace import materialize_with_count

RFM_COLUMNS = ["n_purchases", "spend_cents", "recency_days"]


def account_clusters(
    spark: SparkSession, data_dir: str, n_segments: int = 5
) -> DataFrame:
    """Assign each buyer a k-means ``segment``, numbered in ascending order of spend.

    Features are log-transformed and standardized so that neither outliers nor differences in
    scale dominate the clustering.
    """
    totals, n_buyers = materialize_with_count(
        read_account_purchases(spark, data_dir)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("n_purchases"),
            F.sum("total_cents").alias("spend_cents"),
            F.max(day_of("placed_at")).alias("last_day"),
        )
    )
    recency = F.datediff(totals.agg(F.max("last_day")).scalar(), "last_day")
    buyers = totals.withColumn("recency_days", recency).select(
        "account_id", *RFM_COLUMNS
    )
    if not n_buyers:
        return buyers.withColumn("segment", F.lit(0))

    features = _add_scaled_features(buyers)
    model = KMeans(k=n_segments, maxIter=100, tol=0.01, seed=0).fit(features)
    centroid_spend = [
        centroid[RFM_COLUMNS.index("spend_cents")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(features).select(*buyers.columns, segment.alias("segment"))


def _add_scaled_features(buyers: DataFrame) -> DataFrame:
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    moments = buyers.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]
    return buyers.withColumn("features", array_to_vector(F.array(*scaled_features)))
