"""Schemas and readers for the corpus tables, stored as ``<name>.parquet`` files or directories."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.folders import Folder

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    # Binary (0/1) labels for a subset of the documents.
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    # Texts used for model evaluation.
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

# A single file in this size range usually has one row group and so is read by one task, yet it
# holds enough text to be worth repartitioning.
UNSPLIT_FILE_BYTES = range(2**22, 2**27)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it is one unsplittable file."""
    df = read_corpus(spark, data_dir, name)
    if len(df.inputFiles()) == 1:
        if Folder(spark, data_dir).size(f"{name}.parquet") in UNSPLIT_FILE_BYTES:
            return df.repartition(spark.sparkContext.defaultParallelism)
    return df
