"""Catalogue search: build an inverted index and rank products for logged queries with BM25."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions import strict_json as json
from tillworks.functions.text import words
from tillworks.operators.lookup import lookup
from tillworks.operators.ranking import top_k
from tillworks.plans.views import shop_events
from tillworks.sources.store import StoredTable
from tillworks.sources.tables import read_table
from tillworks.sources.workspace import materialize, resolve_output_dir

# BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75
# Products with more query terms than this generate too many pairs and are matched term by term.
MAX_PAIRED_WORDS = 128


def search_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_results: int = 10
) -> DataFrame:
    """Write an inverted index of the catalogue and return the top products for each logged query.

    A product matches if its title, brand and tags together contain every query term. Matches are
    ranked by BM25, rounded to six decimals, then by id. A rerun overwrites the index.
    """
    index = StoredTable(spark, f"{resolve_output_dir(spark, out_dir)}/catalogue_index")
    products = read_table(spark, data_dir, "products")
    index.replace(_postings(products), n_products=products.count())
    matches = _score_matches(index, _read_search_terms(spark, data_dir))
    ranked = top_k(
        matches, ["query_text"], [F.round("score", 6).desc(), "product_id"], n_results
    )
    return ranked.select("query_text", "place", "product_id", "score")


def _postings(products: DataFrame) -> DataFrame:
    return (
        products.select(
            "product_id", words(F.concat_ws(" ", "title", "brand", "tags")).alias("all")
        )
        .withColumn("length", F.size("all"))
        .select("product_id", "length", F.explode("all").alias("word"))
        .groupBy("word", "product_id", "length")
        .agg(F.count("*").alias("frequency"))
    )


def _read_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct query and ``word``, with the query's term count."""
    terms = F.sort_array(
        F.array_distinct(words(json.as_string(json.get_member("members", "q"))))
    )
    events = shop_events(spark, data_dir, "search").select(
        json.parse_object("props").alias("members")
    )
    return (
        materialize(events.select(terms.alias("all")).distinct())
        .withColumns({"query_text": F.array_join("all", " "), "n_words": F.size("all")})
        .select("query_text", "n_words", F.explode("all").alias("word"))
    )


def _score_matches(index: StoredTable, search_terms: DataFrame) -> DataFrame:
    """Compute the BM25 ``score`` of every product that contains all terms of a query."""
    postings = index.read()
    n_products = index.notes["n_products"]
    term_stats = materialize(
        postings.groupBy("word").agg(
            F.count("*").alias("n"), F.sum("frequency").alias("n_uses")
        )
    )
    mean_length = (term_stats.agg(F.sum("n_uses")).first()[0] or 1) / max(n_products, 1)
    queries = materialize(
        lookup(search_terms, term_stats, ["word"])
        .groupBy("query_text", "n_words")
        .agg(F.sort_array(F.collect_list(F.struct("n", "word"))).alias("by_rarity"))
        .filter(F.size("by_rarity") == F.col("n_words"))
        .select("query_text", F.col("by_rarity.word").alias("asked"))
    )
    query_term_stats = term_stats.join(
        queries.select(F.explode("asked").alias("word")).distinct(), "word"
    )
    doc_freq = F.col("n")
    term_freq = F.col("frequency")
    length_norm = K1 * (1 - B + B * F.col("length") / mean_length)
    term_score = (
        F.log1p((n_products - doc_freq + 0.5) / (doc_freq + 0.5))
        * (K1 + 1)
        * term_freq
        / (term_freq + length_norm)
    )
    products = materialize(
        lookup(postings.dropna(subset="product_id"), query_term_stats, ["word"])
        .groupBy("product_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("n", "word", term_score.alias("gain")))
            ).alias("held")
        )
        .select(
            "product_id",
            F.col("held.word").alias("words"),
            F.col("held.gain").alias("gains"),
        )
    )
    within_pair_limit = F.size("words") <= MAX_PAIRED_WORDS
    return _matches_by_pair(queries, products.filter(within_pair_limit)).union(
        _matches_by_word(queries, products.filter(~within_pair_limit))
    )


def _matches_by_pair(queries: DataFrame, products: DataFrame) -> DataFrame:
    """Match products to queries by joining product term pairs on each query's two rarest terms.

    The cost per product is therefore independent of how many queries share one of its terms. Both
    sides sort their terms by ascending document frequency, and a single term is paired with itself.
    """
    query_terms = F.col("asked")
    product_terms = F.col("words")
    term_scores = F.col("gains")
    key_exprs = {
        "rarest": query_terms[0],
        "second": F.coalesce(F.get(query_terms, 1), query_terms[0]),
    }
    queries, join_keys, i, j = (
        queries.withColumns(key_exprs),
        list(key_exprs),
        F.col("at"),
        F.col("to"),
    )
    pairs = (
        products.select("*", F.posexplode(product_terms).alias("at", "rarest"))
        .withColumn("to", F.explode(F.sequence(i, F.size(product_terms) - 1)))
        .select(
            "rarest",
            product_terms[j].alias("second"),
            "product_id",
            (term_scores[i] + F.when(j > i, term_scores[j]).otherwise(0)).alias(
                "score"
            ),
        )
    )
    pairs = materialize(lookup(pairs, queries.select(join_keys).distinct(), join_keys))
    short_queries, long_queries = (
        queries.filter(cond)
        for cond in (F.size(query_terms) <= 2, F.size(query_terms) > 2)
    )
    score = F.aggregate(
        query_terms,
        F.lit(0.0),
        lambda acc, term: acc + term_scores[F.array_position(product_terms, term) - 1],
    )
    # Join the product term arrays first to check the remaining terms without shuffling candidates.
    long_matches = (
        lookup(pairs, long_queries.select(join_keys).distinct(), join_keys)
        .join(products, "product_id")
        .join(long_queries, join_keys)
        .filter(F.size(F.array_except(query_terms, product_terms)) == 0)
        .select("query_text", "product_id", score.alias("score"))
    )
    return (
        pairs.join(short_queries, join_keys)
        .select(long_matches.columns)
        .union(long_matches)
    )


def _matches_by_word(queries: DataFrame, products: DataFrame) -> DataFrame:
    """Find candidate products by each query's rarest term, then check them for the other terms."""
    postings = products.select(
        "product_id", F.inline(F.arrays_zip("words", "gains")).alias("word", "gain")
    )
    return (
        queries.join(postings, F.col("asked")[0] == F.col("word"))
        .withColumn("n_words", F.size("asked"))
        .select("query_text", "n_words", "product_id", F.explode("asked").alias("word"))
        .join(postings, ["word", "product_id"])
        .groupBy("query_text", "n_words", "product_id")
        .agg(F.count("*").alias("n_found"), F.sum("gain").alias("score"))
        .filter("n_found = n_words")
        .select("query_text", "product_id", "score")
    )
