"""A/B experiments."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.numbers import sum_or_zero, two_proportion_z
from tillworks.plans.views import read_active_purchases, shop_events
from tillworks.sources.workspace import materialize

# Length of the spend windows before and after a device's first exposure.
SPENDING_PERIOD = timedelta(days=28)


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's device and buyer counts per arm and the conversion rate z-score.

    A buyer is a device that purchases at or after its first exposure. Devices exposed to both arms
    would contaminate the comparison, so they are excluded and reported in ``n_mixed``.
    """
    buyers = (
        shop_events(spark, data_dir, "purchase")
        .groupBy("device_id")
        .agg(F.max("event_time").alias("last_bought_at"))
    )
    is_control = F.col("is_control")
    is_treatment = F.col("is_treatment")
    converted = F.col("last_bought_at") >= F.col("exposed_at")
    z_score = two_proportion_z(
        F.col("control_buyers"),
        F.col("n_control"),
        F.col("treatment_buyers"),
        F.col("n_treatment"),
    )
    return (
        _first_exposures(spark, data_dir)
        .join(buyers, "device_id", "left")
        .groupBy("experiment")
        .agg(
            F.count_if(~is_control & ~is_treatment).alias("n_mixed"),
            F.count_if(is_control).alias("n_control"),
            F.count_if(is_treatment).alias("n_treatment"),
            F.count_if(is_control & converted).alias("control_buyers"),
            F.count_if(is_treatment & converted).alias("treatment_buyers"),
        )
        .withColumn("z_score", z_score)
    )


def experiment_revenue_lift(
    spark: SparkSession, data_dir: str, period: timedelta = SPENDING_PERIOD
) -> DataFrame:
    """Estimate each experiment's revenue lift per device, adjusted for pre-exposure spend.

    ``raw_lift_cents`` is the difference in mean spend between arms over the ``period`` from first
    exposure. ``lift_cents`` reduces variance by using the preceding period's spend as a covariate
    (CUPED; Deng, Xu, Kohavi and Walker, WSDM 2013). Its ``standard_error`` is null unless each arm
    has at least two devices. A ``split_z_score`` far from 0 indicates a sample ratio mismatch
    against a 50/50 split. Devices exposed to both arms are excluded, and recently exposed devices
    contribute their spend to date.
    """
    pre_spend = F.col("earlier")
    post_spend = F.col("later")
    is_treated = F.col("is_treatment")
    theta = F.zeroifnull(
        F.try_divide(F.covar_pop(pre_spend, post_spend), F.var_pop(pre_spend))
    )

    def diff_in_means(cents: Column) -> Column:
        return F.avg(F.when(is_treated, cents)) - F.avg(F.when(~is_treated, cents))

    def variance_of_mean(in_arm: Column) -> Column:
        x = F.when(in_arm, pre_spend)
        y = F.when(in_arm, post_spend)
        variance = (
            F.var_samp(y)
            - 2 * theta * F.covar_samp(x, y)
            + theta * theta * F.var_samp(x)
        )
        # Floating-point error can make a zero variance slightly negative.
        return F.try_divide(F.abs(variance), F.count_if(in_arm))

    n_control = F.count_if(~is_treated)
    n_treatment = F.count_if(is_treated)
    return (
        _spending_around_exposure(
            _first_exposures(spark, data_dir),
            read_active_purchases(spark, data_dir),
            period,
        )
        .groupBy("experiment")
        .agg(
            n_control.alias("n_control"),
            n_treatment.alias("n_treatment"),
            ((n_treatment - n_control) / F.sqrt(F.count("*"))).alias("split_z_score"),
            F.avg(F.when(~is_treated, post_spend)).alias("control_cents"),
            diff_in_means(post_spend).alias("raw_lift_cents"),
            (diff_in_means(post_spend) - theta * diff_in_means(pre_spend)).alias(
                "lift_cents"
            ),
            F.sqrt(variance_of_mean(is_treated) + variance_of_mean(~is_treated)).alias(
                "standard_error"
            ),
        )
    )


def _first_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's first exposure time per experiment and whether it saw only one arm."""
    is_treated = F.col("arm") == "treatment"
    return (
        shop_events(spark, data_dir)
        .select("device_id", "event_time", F.inline("experiments"))
        .filter(F.col("name").isNotNull() & F.col("arm").isin("control", "treatment"))
        .groupBy("device_id", F.col("name").alias("experiment"))
        .agg(
            F.min("event_time").alias("exposed_at"),
            F.every(~is_treated).alias("is_control"),
            F.every(is_treated).alias("is_treatment"),
        )
    )


def _spending_around_exposure(
    exposures: DataFrame, purchases: DataFrame, period: timedelta
) -> DataFrame:
    """Sum each single-arm device's spend before (``earlier``) and after (``later``) exposure.

    Devices without purchases are added with a union, because Spark cannot split a skewed device's
    purchases across tasks on the nullable side of an outer join.
    """
    participants = materialize(
        exposures.filter("is_control OR is_treatment").drop("is_control")
    )
    placed_at = F.col("placed_at")
    exposed_at = F.col("exposed_at")
    cents = F.col("total_cents")
    purchases_in_window = (
        purchases.select("device_id", "placed_at", "total_cents")
        .join(participants, "device_id")
        .filter(
            (placed_at >= exposed_at - F.lit(period))
            & (placed_at < exposed_at + F.lit(period))
        )
    )
    return (
        purchases_in_window.unionByName(participants, allowMissingColumns=True)
        .groupBy("experiment", "device_id", "is_treatment")
        .agg(
            sum_or_zero(F.when(placed_at < exposed_at, cents)).alias("earlier"),
            sum_or_zero(F.when(placed_at >= exposed_at, cents)).alias("later"),
        )
    )
