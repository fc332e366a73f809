"""Five-stage pipeline that turns raw documents into shuffled token ids.

Each stage takes a Spark session, the output of the previous stage, and the directory containing
the corpus tables. Every stage but the last returns input rows unchanged, preserving extra columns
regardless of their names. From the mixing stage onward, ``shard`` and ``position`` define the
training order and overwrite any existing columns with those names. Texts are never truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm import bpe
from tillworks.llm.batches import configure_small_batches
from tillworks.llm.exact_dedup import drop_exact_duplicates
from tillworks.llm.mixing import apply_mix
from tillworks.llm.queries import (
    default_vocabulary,
    production_mix,
    token_summary,
    train_toxicity_model,
)
from tillworks.llm.simhash import drop_near_duplicates
from tillworks.llm.tables import read_repartitioned
from tillworks.llm.toxicity import drop_toxic
from tillworks.sources.workspace import materialize_with_cleanup, delete_scratch_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Classification depends only on the text, so duplicate rows are all kept or all dropped. Null
    and empty texts are kept.
    """
    configure_small_batches(spark)
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are equal ignoring whitespace, keeping the longest.

    Ties are broken by smallest id (nulls last), and only one of several identical rows is kept.
    Null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash cluster (3-word shingles, Hamming distance at most 3).

    The row with the smallest id (nulls last) is kept, exactly once even if it is duplicated. Texts
    with no words, including nulls, form a single cluster.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match each source's weight, then shuffle them.

    Null is treated as a separate source. Duplicate rows and rows with a null id are sampled like
    any other document. Documents with no words are excluded.
    """
    return apply_mix(docs, production_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and decoded text.

    Duplicate rows are encoded individually, and ``shard`` and ``position`` are preserved if
    present. Null or empty text produces no token ids.
    """
    configure_small_batches(spark)
    encoded = bpe.encode(docs, default_vocabulary(), with_decoded=True)
    order_columns = [name for name in ("shard", "position") if name in docs.columns]
    return encoded.select("doc_id", *token_summary(), "token_ids", *order_columns)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    scratch_tables = []
    for _, stage in STAGES:
        docs = materialize_with_cleanup(stage, spark, docs, sf_dir)
        delete_scratch_tables(*scratch_tables)
        scratch_tables = [docs]
    return docs
