"""Run each corpus operator with production settings on its full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import bpe
from tillworks.llm.chat import messages_to_events, format_chats
from tillworks.llm.chat_audit import audit_chats
from tillworks.llm.collocations import find_collocations, top_collocations
from tillworks.llm.columns import null_to_empty
from tillworks.llm.exact_dedup import track_duplicates
from tillworks.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
    augment_layouts,
)
from tillworks.llm.mixing import MixPlan, plan_mix
from tillworks.llm.ranked_search import index_terms, rank_documents
from tillworks.llm.repeats import remove_repeats
from tillworks.llm.search import build_index, search
from tillworks.llm.secret_scan import BASE_RULES, scan_secrets
from tillworks.llm.shards import store
from tillworks.llm.simhash import near_duplicate_groups
from tillworks.llm.tables import read_corpus, read_repartitioned, table_path
from tillworks.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tillworks.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    fit_model_from_rules,
)
from tillworks.sources.workspace import delete_scratch_tables

VOCABULARY = "word_bpe_49k.json"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
PASSAGE_WORDS = 50
URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_repartitioned(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest for the three base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_repartitioned(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag the 20% held out from training."""
    docs = read_repartitioned(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of both forms."""
    docs = read_repartitioned(spark, data_dir, "documents")
    encoded = bpe.encode(docs, vocabulary or default_vocabulary(), with_decoded=True)
    return encoded.select("doc_id", *token_summary())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 400+ bytes, and count the words in repeats of 50+ words.

    In ``kept_text``, partial UTF-8 characters left at a removal boundary are replaced with U+FFFD.
    """
    docs = read_repartitioned(spark, data_dir, "documents")
    n_bytes = F.octet_length(null_to_empty("text")).cast("bigint")
    spans = F.transform(
        "removed", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return remove_repeats(docs, min_words=PASSAGE_WORDS).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
        F.expr("size(removed) > 0 OR n_repeated_words > 0").alias("has_repeats"),
        F.array_join(spans, ",").alias("removed_spans"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each document's duplicate group size, ignoring whitespace, and which id is kept."""
    report = track_duplicates(spark, table_path(data_dir, "documents"), out_dir)
    return report.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights, and report the words sampled from each document."""
    return (
        production_mix(read_repartitioned(spark, data_dir, "documents"))
        .taken()
        .drop("source")
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, and audit the result by parsing it back."""
    return audit_chats(
        format_chats(messages_to_events(read_corpus(spark, data_dir, "conversations")))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages that have article markup."""
    model = fit_extractor(
        augment_layouts(label_by_markup(read_corpus(spark, data_dir, "pages")))
    )
    return extract_main_text(
        read_repartitioned(spark, data_dir, "pages"), model
    ).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def similar_documents(
    spark: SparkSession, data_dir: str, k: int = 10, every: int = 20
) -> DataFrame:
    """Find the top ``k`` BM25 matches for each document whose id is a multiple of ``every``.

    The document's full text is used as the query.
    """
    docs = read_corpus(spark, data_dir, "documents")
    queries = docs.filter(F.col("doc_id") % every == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    index = store(build_index(read_repartitioned(spark, data_dir, "documents")))
    matches = search(index, queries, k)
    delete_scratch_tables(index)
    return matches


def benchmark_matches(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Rank all documents against each benchmark item to detect possible contamination."""
    items = read_corpus(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    index = store(index_terms(read_repartitioned(spark, data_dir, "documents")))
    matches = rank_documents(index, items, k)
    delete_scratch_tables(index)
    return matches.withColumnRenamed("query_id", "item_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model trained on the matched pages."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES, fit_model_from_rules(pages, URL_RULES)).drop(
        "url"
    )


def common_phrases(spark: SparkSession, data_dir: str, k: int = 2000) -> DataFrame:
    """Rank each language's collocations of two to four words by association strength."""
    return top_collocations(
        find_collocations(read_repartitioned(spark, data_dir, "documents")), k
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` with the labels in ``data_dir``, excluding the holdout."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, with source weights cycling 3, 1, 2 and a two-epoch cap."""

    def get_weight(source_index: Column) -> Column:
        return F.lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]

    return plan_mix(docs, get_weight, MIX_VOLUME, MAX_EPOCHS)


def default_vocabulary() -> str:
    """Return the path of the production vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_summary() -> list[Column]:
    """Return columns for the token count and the digests of ``token_ids`` and ``decoded``."""
    return [
        F.expr("octet_length(token_ids) DIV 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
