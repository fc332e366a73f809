import random
import re
from collections import Counter
from hashlib import sha256
from itertools import compress
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, random_text, replace_random_words
from tests.support.compare import assert_same_rows
from tests.support.tables import read_table_rows
from tillworks.llm.queries import repeated_passages
from tillworks.llm.repeats import remove_repeats, iter_segments
from tillworks.llm.run_index import RunLengthIndex

SHORT_BYTE_STRINGS = st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes)


def reference_removal(texts, window):
    """Yield each text's removed spans and remaining bytes by counting every byte window."""
    encoded_texts = [(text or "").encode() for text in texts]
    iter_ngrams = lambda data: (
        data[offset : offset + window] for offset in range(len(data) - window + 1)
    )
    counts = Counter(ngram for data in encoded_texts for ngram in iter_ngrams(data))
    for data in encoded_texts:
        keep_mask = bytearray(b"\1" * len(data))
        for offset, ngram in enumerate(iter_ngrams(data)):
            if counts[ngram] > 1:
                keep_mask[offset : offset + window] = bytes(window)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\0+", keep_mask)
        ]
        yield spans, bytes(compress(data, keep_mask))


def reference_repeated_word_counts(texts, window):
    """Yield the number of words covered by a repeated n-gram in each text, by brute force."""
    tokenized_texts = [tuple((text or "").encode().split()) for text in texts]
    iter_ngrams = lambda words: (
        words[i : i + window] for i in range(len(words) - window + 1)
    )
    counts = Counter(ngram for words in tokenized_texts for ngram in iter_ngrams(words))
    for words in tokenized_texts:
        starts = (i for i, ngram in enumerate(iter_ngrams(words)) if counts[ngram] > 1)
        yield len({start + offset for start in starts for offset in range(window)})


def assert_removal_matches_reference(spark, rows, window, **options):
    docs_df = documents(
        spark, [(*row, "mine", 0) for row in rows], ", found STRING, removed INT"
    )
    removals = reference_removal([text for _, text in rows], window)
    expected = [(*row, "mine", *removal) for row, removal in zip(rows, removals)]
    assert_same_rows(remove_repeats(docs_df, window, **options), expected)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(SHORT_BYTE_STRINGS, min_size=1, max_size=4), st.integers(1, 3))
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(
    texts, n_repeats
):
    texts = [*texts, texts[0] * n_repeats]
    index = RunLengthIndex(texts)
    suffixes = {
        start + offset: text[offset:]
        for start, text in zip(index.starts, texts)
        for offset in range(len(text))
    }
    match_lengths = index.matching_statistics(np.arange(len(texts)))
    for pos, suffix in suffixes.items():
        others = (other for other_pos, other in suffixes.items() if other_pos != pos)
        assert match_lengths[pos] == max(
            len(commonprefix([suffix, other])) for other in [b"", *others]
        )


def test_similar_texts_compress_to_few_runs():
    rng = random.Random(1)
    text = random_text(rng, 500)
    texts = [replace_random_words(rng, text, 1).encode() for _ in range(50)]
    assert RunLengthIndex(texts).n_runs < sum(map(len, texts)) / 40


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(SHORT_BYTE_STRINGS, min_size=1), st.integers(1, 12), st.integers(0, 6))
def test_segments_cover_each_window_once_and_equal_windows_share_a_bucket(
    texts, anchor_size, extra_bytes
):
    window, buckets = anchor_size + extra_bytes, {}
    for data in texts:
        starts = []
        for start, end, bucket, _ in iter_segments(data, window, anchor_size):
            for offset in range(start, end - window + 1):
                starts.append(offset)
                assert (
                    buckets.setdefault(data[offset : offset + window], bucket) == bucket
                )
        assert starts == list(range(len(data) - window + 1))


def test_repeated_passages_match_reference_on_sample_data(spark, sample_dir):
    rows = read_table_rows(sample_dir("sf0.001"), "documents")
    texts = [row["text"] for row in rows]
    expected = []
    reference = zip(
        rows, reference_removal(texts, 400), reference_repeated_word_counts(texts, 50)
    )
    for row, (spans, remaining), n_words in reference:
        size, spans_str = len(row["text"].encode()), ",".join(
            map("{start}:{end}".format_map, spans)
        )
        removal_stats = (
            row["doc_id"],
            size,
            size - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        repeat_stats = n_words, bool(spans or n_words)
        expected.append(
            (
                *removal_stats,
                *repeat_stats,
                spans_str,
                remaining.decode(errors="replace"),
            )
        )
    assert any(0 < n_removed < size for _, size, n_removed, *_ in expected)
    assert_same_rows(repeated_passages(spark, sample_dir("sf0.001")), expected)


def test_handles_edge_case_rows_and_window_size_boundaries(spark):
    rng = random.Random(2)
    random_letters = lambda n: "".join(rng.choices("abcdefgh", k=n))
    exact = random_letters(400)
    short = random_letters(399)
    duplicate = random_letters(500)
    long = random_text(rng, 30_000)
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        f"1{exact}2",
        f"3{exact}4",
        f"5{short}6",
        f"7{short}8",
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "é" * 9000,
        long,
        long[60_000:70_000],
        exact[:200],
        exact[200:],
    ]
    rows = [
        *enumerate(texts),
        (99, duplicate),
        (99, duplicate),
        (99, random_letters(500)),
        (None, random_letters(300) * 3),
    ]
    assert_removal_matches_reference(spark, rows, 400)


@pytest.mark.usefixtures("no_broadcasts", "tiny_batches")
def test_oversized_buckets_are_repartitioned_without_losing_matches(spark):
    rng = random.Random(3)
    passage = random_text(rng, 25)
    texts = [
        f"{random_text(rng, 9)} {replace_random_words(rng, passage, i % 2)} {random_text(rng, 9)}"
        for i in range(150)
    ]
    assert_removal_matches_reference(
        spark, list(enumerate(texts)), 50, max_bucket_bytes=300
    )


@pytest.mark.parametrize("max_bucket_bytes", [200, 2**20])
def test_repeated_short_words_are_counted_regardless_of_whitespace(
    spark, max_bucket_bytes
):
    rng = random.Random(4)
    passage, too_short = ([str(rng.randrange(999)) for _ in range(n)] for n in (51, 49))
    texts = [
        f"{random_text(rng, 30)} a{i} {rng.choice([' ', chr(10), '  ']).join(words)} z{i}"
        for i, words in enumerate([passage, too_short] * 20)
    ]
    texts += [None, "", " ", "la " * 51, random_text(rng, 70_000)]
    expected = list(reference_repeated_word_counts(texts, 50))
    assert expected == [51, 0] * 20 + [0, 0, 0, 51, 0]
    result_df = remove_repeats(
        documents(spark, list(enumerate(texts))), 400, max_bucket_bytes, 50
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "n_repeated_words", "size(removed)"),
        [(doc_id, n_words, 0) for doc_id, n_words in enumerate(expected)],
    )
