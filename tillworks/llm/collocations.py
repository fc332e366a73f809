"""Find collocations per language: phrases whose parts rarely occur without each other.

All statistics come from one table of stripes (next-word counts per prefix). Stripe entries are the
candidate phrases, a stripe's sum is the count of a candidate's part, and the maxima identify
candidates that are subsumed by a longer phrase.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import int_div
from tillworks.llm.stripes import count_stripes
from tillworks.llm.words import WordSplitter
from tillworks.operators.lookup import lookup
from tillworks.operators.ranking import top_k
from tillworks.session import get_shuffle_partitions
from tillworks.sources.workspace import materialize

MAX_WORDS = 4
MIN_COUNT = 30
SUBSUMED_PERCENT = 80
UNKNOWN_LANGUAGE = "und"
# Phrases never span punctuation or line breaks.
SPLITTER = WordSplitter(spaces=" \t", breaks=".,;:!?\n\x0b\f\r")
# The score of a phrase whose parts occur nowhere else.
PERFECT_SCORE = 1_000_000
# Fan-in of the top-k merge: the number of partial rankings combined at a time per language.
RANKING_BUCKETS = 64


def find_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    subsumed_percent: int = SUBSUMED_PERCENT,
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words seen at least ``min_count`` times in a ``lang``.

    Returns ``lang``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two parts, the
    language's total word count ``n``, and ``score``: the Dice coefficient ``2a / (l + r)`` in
    millionths, rounded down. The lowest-scoring two-way split is used, with ties going to the
    first. A phrase is dropped if a longer candidate containing it has at least ``subsumed_percent``
    percent of its count.

    Only A to Z are lower-cased, and overlapping occurrences are counted. A null language becomes
    ``und``, null and empty texts have no words, duplicate rows are each counted, and other columns
    are ignored.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2, and min_count at least 1")
    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text"
    )
    stripes = count_stripes(texts, SPLITTER, max_words, min_count)
    prefix_totals = materialize(
        stripes.groupBy("lang", "prefix").agg(F.sum("n").alias("total"))
    )
    candidates = stripes.filter("prefix != '' AND word != ''").select(
        "lang",
        F.concat_ws(" ", "prefix", "word").alias("phrase"),
        F.col("n").alias("a"),
        (F.regexp_count("prefix", F.lit(" ")) + 2).alias("n_words"),
    )
    scored = _find_weakest_splits(
        _drop_subsumed(candidates, subsumed_percent), prefix_totals
    )
    lang_totals = prefix_totals.filter("prefix = ''").select(
        "lang", F.col("total").alias("n")
    )
    return lookup(scored, lang_totals, ["lang"]).select(
        "lang", "phrase", "a", "l", "r", "n", "score"
    )


def top_collocations(collocations: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` per language by score, count and phrase bytes, with a 1-based ``rank``.

    Ranking runs in stages over hash buckets, so no single task sorts all of a language's phrases.
    """
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    n_buckets = get_shuffle_partitions(collocations.sparkSession)
    while n_buckets > 1:
        bucketed = collocations.withColumn(
            "heat", F.pmod(F.xxhash64("phrase"), n_buckets)
        )
        collocations = top_k(bucketed, ["lang", "heat"], order_by, k, "rank").drop(
            "heat", "rank"
        )
        n_buckets = ceil(n_buckets / RANKING_BUCKETS)
    ranked = top_k(collocations, ["lang"], order_by, k, "rank")
    return ranked.select(
        "lang", F.col("rank").cast("bigint"), *collocations.drop("lang").columns
    )


def _drop_subsumed(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop candidates contained in a longer one with at least ``percent`` percent of their count.

    Checking one-word extensions is enough, since a phrase is never rarer than one that contains it.
    The most frequent right extension is the maximum of a stripe, and the most frequent left
    extension is the maximum of one word's entries across stripes.
    """
    subphrases = F.array(_words(F.col("n_words") - 1), _words(1 - F.col("n_words")))
    extension_counts = (
        candidates.filter("n_words > 2")
        .select("lang", F.explode(subphrases).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("rival"))
    )
    not_subsumed = F.col("rival").isNull() | (
        _widen_count("rival") * 100 < _widen_count("a") * percent
    )
    return (
        candidates.join(extension_counts, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("rival")
    )


def _find_weakest_splits(candidates: DataFrame, prefix_totals: DataFrame) -> DataFrame:
    splits = candidates.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    for count_col, n_words in {
        "l": F.col("k"),
        "r": F.col("k") - F.col("n_words"),
    }.items():
        parts = splits.withColumn("part", _words(n_words))
        splits = parts.join(
            prefix_totals.toDF("lang", "part", count_col), ["lang", "part"]
        ).drop("part")
    score = int_div(
        _widen_count("a") * (2 * PERFECT_SCORE), _widen_count("l") + _widen_count("r")
    )
    weakest_split = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest_split)
        .select("lang", "phrase", "a", "cut.*")
    )


def _words(count: Column) -> Column:
    """Return the first ``count`` words of ``phrase``, or the last ones if ``count`` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def _widen_count(count: str) -> Column:
    """Cast a count column to decimal so that multiplication cannot overflow."""
    return F.col(count).cast("decimal(19,0)")
