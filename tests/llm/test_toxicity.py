"""Tests for toxicity filtering. All insults, plain and obfuscated, are synthetic test data."""

import random
import re
from collections import Counter
from itertools import product
from math import exp, log

import numpy as np
import pytest

from tests.llm.corpus import documents, random_text, replace_random_words, write_corpus
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import create_df, read_table_rows
from tillworks.llm.deobfuscation import (
    N_SYMBOLS,
    ORDER,
    Deobfuscator,
    fit_language_model,
    build_lattice,
)
from tillworks.llm.gram_odds import count_ngrams, log_ratios
from tillworks.llm.queries import toxicity_scores
from tillworks.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

INSULTS = ["nitwit", "buffoon", "dolt", "imbecile"]


def labelled_corpus():
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(300):
        insult = rng.choice(INSULTS) if doc_id % 4 == 0 else ""
        rows.append(
            (doc_id, f"{random_text(rng, 30)} {insult} {random_text(rng, 30)}.")
        )
        labels.append((doc_id, 1, int(bool(insult))))
    return rows, labels


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = labelled_corpus()
    rows += [(None, "stray"), (1000, None), rows[0]]
    labels += [(None, 1, 1), (1000, 1, 0), (1, 1, None), (0, 1, 0), (5000, 1, 1)]
    labels = create_df(spark, "doc_id BIGINT, text INT, toxic INT", labels)
    return fit_toxicity(
        documents(spark, rows, ", toxic STRING"), labels, max_training_rows=250
    )


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("Kalo N1TW1T, rama!", "kalo nitwit rama"),
        ("d0lt 1mb3c1l3", "dolt imbecile"),
        ("kalo b u f f o o n rama", "kalo buffoon rama"),
        ("d.o.l.t and n-1-t-w-!-t", "dolt and nitwit"),
        ("n. i. t. w. i. t. rama", "nitwit rama"),
        ("b - u - f - f - o - o - n", "buffoon"),
        ("d o l t  n i t w i t", "dolt nitwit"),
        ("im\u00adbe\u200bcile", "imbecile"),
        ("buffffooooon dooooolt", "buffoon dolt"),
        ("doolt nniittwwiitt", "dolt nitwit"),
        ("kalo imbe cile rama", "kalo imbecile rama"),
        ("ni tw it, buf foon", "nitwit buffoon"),
        ("n1t w1t", "nitwit"),
        ("ddoo lltt", "dolt"),
        ("d,o,l,t", "dolt"),
        ("d|o|l|t", "dolt"),
        ("d\to\nl\r\nt", "dolt"),
        ("d     o /// l \u2014 t", "dolt"),
        ("in 2024 it cost $300 !!!", "in 2024 it cost 300"),
        ("", ""),
    ],
)
def test_restores_obfuscated_text(model, disguised, plain):
    assert Deobfuscator(model.language_model).restore(disguised) == plain


def test_restore_leaves_plain_words_unchanged(spark):
    texts = [text[:-1] for _, text in labelled_corpus()[0]] + [
        "длинная аллея ведёт домой"
    ]
    deobfuscator = Deobfuscator(
        fit_language_model(documents(spark, list(enumerate(texts))))
    )
    assert [deobfuscator.restore(text).split() for text in texts] == [
        text.split() for text in texts
    ]


def test_batch_restore_matches_per_text_restore(model):
    rng = random.Random(7)
    deobfuscator = Deobfuscator(model.language_model)
    fragments = [
        "",
        " ",
        "d",
        "o",
        "l t",
        "imbe",
        "cile",
        "n1t",
        "w1t",
        "ΟΣ",
        "\x01\x02\x03",
        "é…é",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(500)]
    assert deobfuscator.restore_all(texts) == list(map(deobfuscator.restore, texts))
    assert deobfuscator.restore_all([]) == []


def test_restore_matches_full_lattice_decoding_on_split_words(model):
    rng = random.Random(4)
    deobfuscator = Deobfuscator(model.language_model)
    for _ in range(300):
        split_insult = " ".join(re.findall("...$|..", rng.choice(INSULTS)))
        text = f"{random_text(rng, 5)} {split_insult} {random_text(rng, 5)}"
        assert deobfuscator.restore(text) == deobfuscator.decode(text)


def test_decoder_finds_minimum_cost_path(model):
    def compute_cost(path):
        context = 0
        total = sum(channel_cost for _, _, channel_cost in path)
        for symbol in b"".join(symbols for _, symbols, _ in path):
            ngram = context * N_SYMBOLS + symbol
            total += float(model.language_model[ngram]) if ngram else 0
            context = ngram % N_SYMBOLS ** (ORDER - 1) if symbol else 0
        return total

    for observed in [
        "k1l0",
        "r a m 3",
        "looo$u",
        "t@1!7",
        "s.0.s.u",
        "do ollt",
        "k,a\tlo",
    ]:
        expected = "".join(
            output
            for output, _, _ in min(product(*build_lattice(observed)), key=compute_cost)
        )
        assert Deobfuscator(model.language_model).decode(observed) == " ".join(
            expected.split()
        )


def test_language_model_probabilities_sum_to_one_per_context(model):
    assert np.allclose(
        np.exp(-model.language_model).reshape(-1, N_SYMBOLS).sum(axis=1), 1, atol=1e-4
    )


def test_drop_toxic_removes_obfuscated_insults_and_keeps_clean_rows(spark, model):
    long_text = random_text(random.Random(2), 100_000)
    clean_rows = [
        (1, None, 7),
        (2, "", 7),
        (None, "kalo rama", None),
        (3, long_text, 7),
        (3, long_text, 7),
    ]
    clean_rows.append((8, "a1" * 20_000, 7))
    toxic_rows = [
        (4, "you n1tw!t", 7),
        (5, "D O L T", 7),
        (6, f"{long_text} imbeeeecile", 7),
    ]
    assert_same_rows(
        drop_toxic(documents(spark, clean_rows + toxic_rows, ", score INT"), model),
        clean_rows,
    )


def test_null_and_empty_texts_score_as_non_toxic(spark, model):
    docs_df = documents(
        spark, [(1, None, "x"), (2, "", "x"), (3, "ka", "x")], ", score STRING"
    )
    null_score, empty_score, clean_score = (
        row[-1] for row in sorted(collect_rows(score_toxicity(docs_df, model)))
    )
    assert 0 < null_score == empty_score < 0.1 and 0 < clean_score < 0.1


def reference_buckets(text):
    """Return the hash buckets of a text's words and six-byte n-grams, without vectorization."""

    def hash_to_bucket(data, size=0):
        key = int.from_bytes(data.rjust(8, b"\0"), "little") + size
        return key * 0x9E3779B97F4A7C15 % 2**64 >> 46

    padded = f" {text} ".encode()
    ngrams = (padded[i : i + 6].ljust(6, b"\0") for i in range(len(padded) - 2))
    return [hash_to_bucket(word[:8], len(word)) for word in padded.split()], list(
        map(hash_to_bucket, ngrams)
    )


def reference_score(model, text):
    restored = Deobfuscator(model.language_model).restore(text)
    cue_log_odds = []
    for word in restored.split():
        if matching_cues := [cue for cue in model.cues if f" {word} ".startswith(cue)]:
            cue_log_odds.append(model.cues[max(matching_cues, key=len)])
    features = [1, 0, 0, 0, 0]
    if cue_log_odds:
        length_adjustment = log(len(restored.split()) / 200) / (
            1 + exp(max(cue_log_odds))
        )
        features = [1, 1, max(cue_log_odds), log(len(cue_log_odds)), length_adjustment]
    for buckets in reference_buckets(restored):
        ratios = [float(model.gram_ratios[bucket]) for bucket in buckets]
        features += [max(ratios), sum(ratios) / len(ratios)]
    return 1 / (1 + exp(-model.weights @ features))


def test_scores_match_reference_and_distinguish_texts_without_cues(spark, model):
    rng = random.Random(5)
    texts = [
        f"{random_text(rng, 30)} {insult}"
        for insult in ["", "", "d0lt", "dolt nitwits"] * 10
    ]
    scored_rows = sorted(
        collect_rows(score_toxicity(documents(spark, list(enumerate(texts))), model))
    )
    scores = [score for *_, score in scored_rows]
    assert scores == pytest.approx(
        [reference_score(model, text) for text in texts], rel=1e-5
    )
    assert len(set(scores)) == len(texts)


def test_ngrams_are_counted_once_per_example_by_weight(spark):
    rng, expected = random.Random(6), Counter()
    texts = (random_text(rng, 9) + " oaf" * (i % 3) for i in range(40))
    rows = [(text, 1 / 2 ** (i % 4), i < 20, i % 3 > 0) for i, text in enumerate(texts)]
    for words, weight, fold, label in rows:
        for bucket in {*sum(reference_buckets(words), []), 2**18}:
            expected[fold, label, bucket] += weight
    schema = "words STRING, weight DOUBLE, half BOOLEAN, label BOOLEAN"
    counts = count_ngrams(create_df(spark, schema, rows))
    assert {
        tuple(index): counts[tuple(index)] for index in np.argwhere(counts)
    } == expected
    ratios = log_ratios(counts.sum(axis=0))
    assert ratios[reference_buckets("oaf")[0]] == ratios.max() > 0


def fit_with_toxic_texts(spark, texts):
    rows, labels = labelled_corpus()
    rows += enumerate(texts, 1000)
    labels += [(doc_id, 1, 1) for doc_id, _ in enumerate(texts, 1000)]
    labels = create_df(spark, "doc_id BIGINT, quality INT, toxic INT", labels)
    return fit_toxicity(documents(spark, rows), labels)


def test_near_duplicate_toxic_examples_do_not_mask_other_insults(spark):
    rng, (rows, labels) = random.Random(3), labelled_corpus()
    long_text = random_text(rng, 1500).replace("k", "g").replace("r", "p")
    model = fit_with_toxic_texts(
        spark, [f"{replace_random_words(rng, long_text, 5)} oaf" for _ in range(300)]
    )
    retained_ids = {
        doc_id for doc_id, _ in collect_rows(drop_toxic(documents(spark, rows), model))
    }
    assert sum(doc_id in retained_ids for doc_id, _, toxic in labels if toxic) == 0
    assert retained_ids == {doc_id for doc_id, _, toxic in labels if not toxic}


def test_whitespace_variants_count_as_one_example(spark):
    long_text = f"{random_text(random.Random(3), 1500)} dolt"
    model = fit_with_toxic_texts(
        spark, [long_text.replace(" ", "\n", n) for n in range(300)]
    )
    assert {cue.strip() for cue in model.cues} == set(INSULTS)


def test_held_out_f1_exceeds_threshold_on_sample_data(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(sample_dir("sf0.1"), "labels")
    }
    scored_rows = collect_rows(toxicity_scores(spark, sample_dir("sf0.1")))
    assert all(
        0 < score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scored_rows
    )
    pairs = [
        (true_labels[doc_id], predicted)
        for doc_id, is_held_out, _, predicted in scored_rows
        if is_held_out and doc_id in true_labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows, labels = labelled_corpus()
    baseline_rows = collect_rows(
        toxicity_scores(
            spark, write_corpus(spark, tmp_path, documents=rows, labels=labels)
        )
    )
    held_out_ids = {
        doc_id for doc_id, is_held_out, _, _ in baseline_rows if is_held_out
    }
    flipped_labels = [
        (doc_id, 1, toxic ^ (doc_id in held_out_ids)) for doc_id, _, toxic in labels
    ]
    result_df = toxicity_scores(
        spark, write_corpus(spark, tmp_path, documents=rows, labels=flipped_labels)
    )
    assert held_out_ids
    assert_same_rows(result_df, baseline_rows)
