import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import random_text, write_corpus
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.tables import create_df
from tillworks.llm import bloom, collocations, stripes
from tillworks.llm.collocations import find_collocations, top_collocations
from tillworks.llm.queries import common_phrases
from tillworks.plans.expected import expected_sql


def reference_ranking(rows, min_count, k):
    """Yield the top ``k`` collocations per language using brute-force n-gram counts."""
    ngram_counts, word_totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            word_totals[lang] += len(words)
            for size in range(1, 5):
                ngram_counts.update(
                    (lang, *words[i : i + size]) for i in range(len(words) - size + 1)
                )
    candidates = {
        (key[0], " ".join(key[1:])): freq
        for key, freq in ngram_counts.items()
        if freq >= min_count
    }
    for lang in word_totals:
        phrase_counts = {
            phrase: freq
            for (phrase_lang, phrase), freq in candidates.items()
            if phrase_lang == lang and " " in phrase
        }
        scored = []
        for phrase, freq in phrase_counts.items():
            longer_phrases = (
                other
                for other in phrase_counts
                if other != phrase and f" {phrase} " in f" {other} "
            )
            if not any(
                100 * phrase_counts[other] >= 80 * freq for other in longer_phrases
            ):
                words = phrase.split(" ")
                splits = [
                    (ngram_counts[lang, *words[:i]], ngram_counts[lang, *words[i:]])
                    for i in range(1, len(words))
                ]
                weakest_split = min(
                    splits, key=lambda split: 2_000_000 * freq // sum(split)
                )
                scored.append(
                    (
                        phrase,
                        freq,
                        *weakest_split,
                        word_totals[lang],
                        2_000_000 * freq // sum(weakest_split),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:k], 1))


def edge_case_rows():
    rng = random.Random(1)
    words = ["a", "A", "b", "É", "é", "😀", "\uffee", "x\u00a0y", "it's", "\0"]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "\x0b", "?!"]
    random_string = lambda n: "".join(
        rng.choice(words) + rng.choice(separators) for _ in range(n)
    )
    rows = [
        (rng.choice(["en", "en", "und", "", None]), random_string(40))
        for _ in range(150)
    ]
    rows += [("en", "New York City Hall opens")] * 9 + [("en", "new york")] * 3
    rows += [
        ("de", None),
        ("de", ""),
        ("fr", "..."),
        ("la", "la " * 50_000),
        ("es", "solo"),
    ]
    return rows + [
        ("xx", f"{random_text(rng, 3)} salt and pepper {random_text(rng, 3)}")
        for _ in range(20)
    ]


def table(spark, rows):
    rows_with_conflicting_columns = [(*row, 1, 2, 3) for row in rows]
    return create_df(
        spark,
        "lang STRING, text STRING, n INT, prefix INT, rank INT",
        rows_with_conflicting_columns,
    )


def test_sample_phrases_match_reference_sql(spark, sample_dir):
    sf_dir = sample_dir("sf0.01")
    assert assert_matches_sql(
        common_phrases(spark, sf_dir), expected_sql(common_phrases), sf_dir
    )


def test_edge_case_phrases_match_reference_sql(spark, tmp_path):
    rows = [
        (doc_id, text, lang) for doc_id, (lang, text) in enumerate(edge_case_rows() * 4)
    ]
    sf_dir = write_corpus(spark, tmp_path, documents=rows)
    assert assert_matches_sql(
        common_phrases(spark, sf_dir), expected_sql(common_phrases), sf_dir
    )


@pytest.mark.usefixtures("no_broadcasts", "tiny_batches")
def test_counts_are_exact_with_banded_stripes_and_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(stripes, "SLOT_OCCURRENCES", 250)
    monkeypatch.setattr(bloom, "MAX_CELLS", 2)
    actual = top_collocations(
        find_collocations(table(spark, edge_case_rows()), min_count=3), 150
    )
    assert_same_rows(actual, list(reference_ranking(edge_case_rows(), 3, 150)))


def test_longer_phrase_subsumes_subphrase_at_80_percent_of_its_count(spark):
    rows = [("a", "x y z")] * 8 + [("a", "x y")] * 2 + [("a", "y z")] * 3
    assert sorted(collect_rows(find_collocations(table(spark, rows), min_count=8))) == [
        ("a", "x y z", 8, 10, 11, 34, 761_904),
        ("a", "y z", 11, 13, 11, 34, 916_666),
    ]


def test_scores_are_exact_when_products_overflow_64_bits(spark, monkeypatch):
    freq, remainder = 2**61 + 1, 2**60
    counts = [
        ("", "x", freq + remainder),
        ("", "y", freq),
        ("x", "y", freq),
        ("x", "", remainder),
        ("y", "", freq),
    ]
    counts = create_df(spark, "prefix STRING, word STRING, n BIGINT", counts)
    counts = counts.withColumn("lang", F.lit("en"))
    monkeypatch.setattr(collocations, "count_stripes", lambda *_: counts)
    assert collect_rows(find_collocations(table(spark, []))) == [
        (
            "en",
            "x y",
            freq,
            freq + remainder,
            freq,
            2 * freq + remainder,
            2_000_000 * freq // (2 * freq + remainder),
        )
    ]
