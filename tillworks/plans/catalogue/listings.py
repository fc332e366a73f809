"""Catalogue listings for the website and exports for external partners."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import clean_tags, slug
from tillworks.functions.times import week_of
from tillworks.session import run_concurrently
from tillworks.sources.formats import FORMAT_OPTIONS, export_table, read_export
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import resolve_output_dir

# Volumetric weight divisor: carriers bill bulky parcels at one gram per this many cubic millimetres.
MM3_PER_BILLED_GRAM = 5000
BILLING_STEP_G = 500


def product_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the product page fields: slug, tags, volume, billable weight and listing week.

    The billable weight is the greater of the actual and the volumetric weight, rounded up to the
    carriers' billing increment. Fields that depend on a missing or non-positive measurement are null.
    """
    measurements = map(
        F.col, ["box.length_mm", "box.width_mm", "box.height_mm", "box.weight_g"]
    )
    # Cast to decimal because the product of three 32-bit dimensions can overflow 64 bits.
    length, width, height, weight = (
        F.when(measurement > 0, measurement).cast("decimal(10,0)")
        for measurement in measurements
    )
    volume_mm3 = length * width * height
    mm3_per_step = MM3_PER_BILLED_GRAM * BILLING_STEP_G
    billed_mm3 = F.greatest(volume_mm3, weight * MM3_PER_BILLED_GRAM) + (
        mm3_per_step - 1
    )
    billable_g = (billed_mm3 - billed_mm3 % mm3_per_step) / MM3_PER_BILLED_GRAM
    has_measurements = volume_mm3.isNotNull() & weight.isNotNull()
    return read_table(spark, data_dir, "products").select(
        "product_id",
        slug("title").alias("slug"),
        clean_tags("tags").alias("clean_tags"),
        (volume_mm3.cast("double") / 1000).alias("volume_cm3"),
        F.when(has_measurements, billable_g.try_cast("bigint")).alias("billable_g"),
        week_of("listed_at").alias("listed_week"),
    )


def export_product_formats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the catalogue for partners as Parquet, ORC, CSV and JSON lines.

    Returns the rows read back from each export, which should match the catalogue exactly. A rerun
    overwrites the previous export.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    products = read_table(spark, data_dir, "products")

    def round_trip(file_format: str) -> DataFrame:
        path = f"{out_dir}/product_export/{file_format}"
        export_table(products, path, file_format)
        exported = read_export(spark, path, file_format, products.schema)
        return exported.withColumn("file_format", F.lit(file_format))

    return reduce(
        DataFrame.union, run_concurrently(spark, round_trip, FORMAT_OPTIONS)
    ).select(
        "file_format",
        "product_id",
        "title",
        "brand",
        "category_id",
        "tags",
        "box.weight_g",
        "description",
        "listed_at",
    )
