"""Extract the main text of web pages with a conditional random field over their blocks.

Labels come from reference texts or unambiguous markup, and ``augment_layouts`` renders the labelled
articles in many additional layouts. Each task fits a model to one shard of the labelled blocks, and
the models are averaged; see Mann et al., "Efficient large-scale distributed training of conditional
maximum entropy models", NIPS 2009.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress
from math import ceil
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillworks.llm.batches import map_texts
from tillworks.llm.crf import Crf, fit_crf
from tillworks.llm.html_blocks import BOILERPLATE_TAGS, Page
from tillworks.llm.html_features import extract_block_features
from tillworks.llm.page_layouts import (
    MAIN_CONTENT_MARKER,
    MAX_PARAGRAPHS,
    generate_page,
)
from tillworks.sources.workspace import materialize, materialize_with_count

# Training limits: labelled pages, augmented layouts, chains, and blocks per chain.
MAX_TRAINING_PAGES = 500
N_LAYOUTS = 4000
MAX_TRAINING_CHAINS, CHAIN_BLOCKS = 6000, 64
N_TRAINING_SHARDS = 4
# Generated pages truncate paragraphs to this length; no feature distinguishes longer ones.
MAX_AUGMENTATION_CHARS = 2000

_BLOCK_TYPE = pa.struct(
    {"text": pa.string(), "features": pa.list_(pa.string()), "main": pa.bool_()}
)
BLOCKS_SCHEMA = from_arrow_type(pa.list_(_BLOCK_TYPE)).simpleString()

# Fallback paragraphs for generated layouts when there are no labelled articles.
_PLACEHOLDER_TEXTS = [
    ("lorem ipsum dolor sit amet " * 2**exponent).strip() + "." for exponent in range(5)
]


def label_by_markup(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Return labelled ``blocks`` for up to ``max_pages`` pages with one ``article`` in their ``html``.

    Pages are sampled by hash from all eligible pages, and only the sample is shuffled. A block is
    main text if it is inside the article and not under a boilerplate tag (menu, aside, form, etc.).
    Blocks under a named element inside the article are ambiguous and are excluded.
    """
    article_pages = pages.select("html").where(
        F.regexp_count("html", F.lit(r"(?i)<article[\s>]")) == 1
    )
    blocks = map_texts(
        _label_blocks_by_markup, F.make_valid_utf8("html"), BLOCKS_SCHEMA
    )
    return _sample_by_hash(article_pages, F.xxhash64("html"), max_pages).select(
        blocks.alias("blocks")
    )


def label_by_text(pages: DataFrame) -> DataFrame:
    """Return ``blocks`` labelled by matching them, in order, against each page's known main ``text``."""
    text_and_html = F.concat_ws(
        "\n", F.regexp_replace(F.nvl("text", F.lit("")), "\n", " "), "html"
    )
    return pages.select(
        map_texts(
            _label_blocks_by_text, F.make_valid_utf8(text_and_html), BLOCKS_SCHEMA
        ).alias("blocks")
    )


def augment_layouts(labelled: DataFrame, n_layouts: int = N_LAYOUTS) -> DataFrame:
    """Return the labelled pages plus about ``n_layouts`` synthetic pages built from their articles."""
    spark = labelled.sparkSession
    labelled = materialize(labelled)
    main_texts = F.slice(
        F.filter("blocks", lambda block: block["main"])["text"], 1, MAX_PARAGRAPHS
    )
    paragraphs = F.transform(
        main_texts, lambda t: F.right(t, F.lit(MAX_AUGMENTATION_CHARS))
    ).alias("paragraphs")
    articles = labelled.select(paragraphs).where("size(paragraphs) > 0").distinct()
    articles = articles.orderBy(F.xxhash64("paragraphs")).limit(n_layouts)
    articles, n_articles = materialize_with_count(articles)
    if not n_articles:
        articles = spark.range(1).select(F.lit(_PLACEHOLDER_TEXTS).alias("paragraphs"))
        n_articles = 1
    copy_index = F.explode(F.sequence(F.lit(1), F.lit(ceil(n_layouts / n_articles))))
    seeded_articles = articles.withColumn("seed", copy_index).withColumn(
        "seed", F.xxhash64("paragraphs", "seed")
    )
    seeded_articles = seeded_articles.repartition(spark.sparkContext.defaultParallelism)
    return labelled.union(
        seeded_articles.mapInArrow(
            _generate_augmented_blocks, f"blocks {BLOCKS_SCHEMA}"
        )
    )


def fit_extractor(labelled: DataFrame, max_chains: int = MAX_TRAINING_CHAINS) -> Crf:
    """Train a CRF on at most ``max_chains`` block sequences from the labelled pages.

    With no training data, the resulting model extracts no text.
    """
    offsets = F.sequence(F.lit(0), F.size("blocks"), F.lit(CHAIN_BLOCKS))
    chunks = F.transform(
        offsets, lambda offset: F.slice("blocks", offset + 1, CHAIN_BLOCKS)
    )
    chains, n_chains = materialize_with_count(
        labelled.select(F.explode(chunks).alias("piece"))
        .where("size(piece) > 0")
        .select("piece.features", F.col("piece.main").alias("labels"))
        .withColumn("lot", F.xxhash64("features", "labels"))
    )
    if n_chains > max_chains:
        chains = _sample_by_hash(chains, F.col("lot"), max_chains)
    shard_models = chains.repartitionById(
        N_TRAINING_SHARDS, F.pmod("lot", N_TRAINING_SHARDS).cast("int")
    ).mapInArrow(
        _fit_shard, "weights MAP<STRING, DOUBLE>, transitions ARRAY<ARRAY<DOUBLE>>"
    )
    rows = shard_models.toArrow().to_pylist()
    return Crf.mean([Crf(dict(row["weights"]), row["transitions"]) for row in rows])


def extract_main_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Add a ``text`` column with the main blocks of each ``html``, in order and whitespace-normalized.

    Character references are decoded. A page that is null, empty or has no article yields an empty
    string. Rows are processed independently, without a shuffle.
    """
    text = map_texts(partial(main_text, model), F.make_valid_utf8("html"), "STRING")
    return pages.withColumn("text", text)


def main_text(model: Crf, html: str) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    return " ".join(
        block.text
        for block in compress(page.blocks, model.decode(extract_block_features(page)))
    )


def _sample_by_hash(df: DataFrame, hash_col: Column, n: int) -> DataFrame:
    """Return the ``n`` distinct rows with the lowest hashes, without shuffling the other rows."""
    lowest_hashes = df.select(hash_col.alias("lot")).distinct().orderBy("lot").limit(n)
    return df.where(
        hash_col <= F.lit(lowest_hashes.agg(F.max("lot")).first()[0])
    ).distinct()


def _fit_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        chains = pa.Table.from_batches(batches).sort_by("lot")
        model = fit_crf(
            chains["features"].combine_chunks(), chains["labels"].combine_chunks()
        )
        weights = pa.array(
            [list(model.weights.items())], pa.map_(pa.string(), pa.float64())
        )
        yield pa.record_batch({"weights": weights, "transitions": [model.transitions]})


def _label_blocks_by_markup(html: str) -> list[tuple]:
    page, blocks = Page(html), []
    for (text, _, element), features in zip(page.blocks, extract_block_features(page)):
        article = element.marks.get("article")
        named_element = element.nearest_named()
        is_main = article is not None and BOILERPLATE_TAGS.isdisjoint(element.marks)
        if not (is_main and named_element and named_element.depth > article.depth):
            blocks.append((text, features, is_main))
    return blocks if any(is_main for *_, is_main in blocks) else []


def _label_blocks_by_text(text_and_html: str) -> list[tuple]:
    reference_text, _, html = text_and_html.partition("\n")
    reference_text = " ".join(reference_text.split()) + " "
    page = Page(html)
    offset = 0
    blocks = []
    for (text, _, _), features in zip(page.blocks, extract_block_features(page)):
        blocks.append(
            (text, features, is_main := reference_text.startswith(f"{text} ", offset))
        )
        offset += is_main * (len(text) + 1)
    return blocks


def _generate_augmented_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for paragraphs, seed in zip(batch["paragraphs"], batch["seed"].to_pylist()):
            page = Page(generate_page(paragraphs.as_py(), Random(seed)))
            blocks = [
                (None, features, block.text.startswith(MAIN_CONTENT_MARKER))
                for block, features in zip(page.blocks, extract_block_features(page))
            ]
            yield pa.record_batch({"blocks": pa.array([blocks], pa.list_(_BLOCK_TYPE))})
