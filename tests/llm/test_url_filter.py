"""All URLs in this file are synthetic test data."""

import random
import re
from collections import Counter, defaultdict
from math import log

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import random_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import create_df, read_table_rows
from tillworks.llm.joins import MAX_BROADCAST_BYTES
from tillworks.llm.markov import BOUNDARY, ORDER, SYMBOL_BITS, extract_ngrams
from tillworks.llm.queries import URL_RULES, url_verdicts
from tillworks.llm.tables import read_corpus
from tillworks.llm.url_filter import (
    Rule,
    apply_rules,
    drop_blocked,
    classify_urls,
    fit_model_from_rules,
)
from tillworks.llm.url_model import fit_url_model
from tillworks.session import settings_applied

LABELLED_URLS_SCHEMA = "url STRING, host STRING, rejected BOOLEAN"


def reference_rule_match(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )


def reference_log_likelihood(training_urls, url):
    """Return the mean log-probability of a URL's symbols under an interpolated n-gram model."""

    def iter_transitions(text):
        symbols = (*[None] * ORDER, *text.encode().lower(), None)
        for i in range(ORDER, len(symbols)):
            yield [symbols[i - size : i] for size in range(ORDER + 1)], symbols[i]

    counts_by_context = defaultdict(Counter)
    log_probs = []
    for contexts, symbol in (
        transition for text in training_urls for transition in iter_transitions(text)
    ):
        for context in contexts:
            counts_by_context[context][symbol] += 1
    for contexts, symbol in iter_transitions(url):
        prob = 1 / 257
        for counts in filter(None, map(counts_by_context.get, contexts)):
            prob = (counts[symbol] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_probs.append(log(prob))
    return sum(log_probs) / len(log_probs)


def generate_labelled_urls(seed, n, noise=0.0):
    rng, rows = random.Random(seed), []
    for _ in range(n):
        is_spam = rng.random() < 0.3
        subdomain = rng.choice(
            ["win-cash", "free-bets"] if is_spam else ["news", "library", "wiki"]
        )
        host = f"{subdomain}.{random_text(rng, 1)}{rng.randrange(99)}.test"
        url = f"HTTP://{host}/{random_text(rng, rng.randint(1, 3)).replace(' ', '/')}"
        rows.append((url, host, is_spam != (rng.random() < noise)))
    return rows


def test_verdicts_use_rules_and_fall_back_to_model(spark, sample_dir):
    urls = {
        row["page_id"]: row["url"]
        for row in read_table_rows(sample_dir("sf0.1"), "pages")
    }
    rows = collect_rows(url_verdicts(spark, sample_dir("sf0.1")))
    model_verdicts = set()
    assert sorted(row[0] for row in rows) == sorted(urls)
    for page_id, *rule_match, verdict, _, block_prob in rows:
        *expected, rule_verdict = reference_rule_match(urls[page_id])
        assert rule_match == expected and verdict == (
            rule_verdict or ["allow", "block"][block_prob > 0.5]
        )
        model_verdicts |= set() if rule_verdict else {verdict}
    assert model_verdicts == {"allow", "block"}


def test_model_predicts_rule_verdicts_on_held_out_pages(spark, sample_dir):
    pages = read_corpus(spark, sample_dir("sf0.1"), "pages")
    model = fit_model_from_rules(pages.filter("crc32(url) % 5 > 0"), URL_RULES)
    predictions = collect_rows(
        classify_urls(pages.filter("crc32(url) % 5 = 0"), [], model)["url", "verdict"]
    )
    is_correct = [
        label == predicted
        for url, predicted in predictions
        if (label := reference_rule_match(url)[-1])
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.85


def test_evidence_is_the_difference_of_mean_log_likelihoods(spark):
    rows = generate_labelled_urls(1, 60)
    edge_cases = [
        (None, "", True),
        ("http://x", "x", None),
        (rows[0][0], rows[0][1], True),
        *rows[:9],
    ]
    model = fit_url_model(create_df(spark, LABELLED_URLS_SCHEMA, rows + edge_cases))
    rejected = {url for url, _, is_rejected in rows if is_rejected} | {rows[0][0]}
    accepted = {url for url, *_ in rows} - rejected
    urls = [row[0] for row in generate_labelled_urls(2, 9)] + [
        "😀",
        "no scheme",
        "http://a/" + "ka" * 9000,
    ]
    expected = [
        (
            u,
            reference_log_likelihood(rejected, u)
            - reference_log_likelihood(accepted, u),
        )
        for u in urls
    ]
    expected += [(None, 0.0), ("", 0.0), expected[0]]
    pages = create_df(
        spark, "url STRING, evidence STRING", [(url, "mine") for url, _ in expected]
    )
    assert_same_rows(
        classify_urls(pages, [], model).select("url", "evidence"), expected
    )


def test_pruned_model_is_small_and_calibrated_on_unseen_hosts(spark):
    model = fit_url_model(
        create_df(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(3, 4000, 0.1)),
        min_gram_share=1 / 500,
    )
    predictions_df = classify_urls(
        create_df(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(4, 3000, 0.1)),
        [],
        model,
    )
    labels, probs = map(
        np.array, zip(*collect_rows(predictions_df.select("rejected", "block_chance")))
    )
    assert np.mean((probs > 0.5) == labels) > 0.85
    for mask in (probs > 0.5, probs <= 0.5):
        assert probs[mask].mean() == pytest.approx(labels[mask].mean(), abs=0.06)

    for markov_model in model.contrast:
        assert 0 < len(markov_model) <= 500 * (ORDER + 1)
        for context in (
            extract_ngrams(pa.array([b"http://win-cash.q"]))[0] >> SYMBOL_BITS
        ):
            ngrams = context << SYMBOL_BITS | np.arange(1, BOUNDARY + 1)
            assert markov_model.chances(ngrams).sum() == pytest.approx(1)


def test_parses_and_matches_edge_case_urls(spark):
    expected = [
        (None, "", "", None, None),
        ("example.org/es/", "", "", None, None),
        ("https://a.org", "a.org", "", None, None),
        ("https://a.org?x=/", "a.org", "", None, None),
        ("https://borg/", "borg", "/", None, None),
        ("https://a.org:80/", "a.org:80", "/", None, None),
        ("://ORG/", "org", "/", "org/", "allow"),
        (
            "x://É.Example.org/es/\n?u=y://z",
            "É.example.org",
            "/es/\n",
            "example.org/es/",
            "block",
        ),
        ("https://example.org/ES/#/es/", "example.org", "/ES/", "org/", "allow"),
        ("https://myexample.org/en/12", "myexample.org", "/en/12", "org/", "allow"),
        (
            "https://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://a.com/de/", "a.com", "/de/", "com/de/", "block"),
    ]
    pages = create_df(spark, "url STRING, host INT", [(row[0], 1) for row in expected])
    assert_same_rows(
        apply_rules(pages, [Rule("allow", "com", "/de/"), *URL_RULES]), expected
    )


def test_only_rules_block_when_training_data_has_one_class(spark):
    rows = [("http://a.com/de/1", "mine")] * 2 + [
        ("http://a.net/de/1", "mine"),
        (None, None),
    ]
    pages = create_df(spark, "url STRING, verdict STRING", rows)
    assert_same_rows(
        drop_blocked(pages, URL_RULES, fit_model_from_rules(pages, URL_RULES)), rows[2:]
    )


def create_rules_df(spark, rules):
    return create_df(
        spark, "verdict STRING, host STRING, path STRING", list(map(tuple, rules))
    )


@pytest.mark.parametrize("max_broadcast_bytes", ["0", "1000000"])
def test_rules_dataframe_and_rules_list_give_same_result(spark, max_broadcast_bytes):
    rng = random.Random(8)

    def random_host_and_path(max_depth):
        host = ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randint(1, max_depth)))
        return host, "".join(
            ["/", *rng.choices("x/é", k=max_depth)][: rng.randint(0, max_depth)]
        )

    rules = [
        Rule(rng.choice(["allow", "block"]), *random_host_and_path(3))
        for _ in range(25)
    ]
    urls = [None, "", "a/x", f"http://{'a.' * 20_000}B/{'x' * 20_000}"]
    urls += [f"https://{''.join(random_host_and_path(5))}?a" for _ in range(400)] * 2
    pages = create_df(
        spark, "url STRING, ruling INT, address INT", [(url, 1, 2) for url in urls]
    )
    expected = collect_rows(apply_rules(pages, rules))
    assert {row[-1] for row in expected} == {"allow", "block", None}
    rules_df = create_rules_df(
        spark, [*rules, *rules, ("block", None, "/"), (None, "a", "")]
    )
    with settings_applied(spark, {MAX_BROADCAST_BYTES: max_broadcast_bytes}):
        assert_same_rows(apply_rules(pages, rules_df), expected)


def test_large_blocklist_on_skewed_host_drops_only_listed_pages(spark):
    pages = spark.range(60_000).selectExpr(
        "id", "concat('http://m.blogs.test/', id, '/') AS url"
    )
    rules_df = spark.range(0, 60_000, 2).selectExpr(
        "'block'", "'blogs.test'", "concat('/', id, '/')"
    )
    rules_df = create_rules_df(spark, [Rule("allow", "test")]).union(rules_df)
    allowed_df = drop_blocked(pages, rules_df, fit_model_from_rules(pages, rules_df))
    assert allowed_df.columns == pages.columns
    assert sorted(page_id for page_id, _ in collect_rows(allowed_df)) == list(
        range(1, 60_000, 2)
    )


def test_empty_rules_match_nothing_and_unknown_verdict_raises(spark):
    pages = create_df(spark, "url STRING", [("http://a.test/x",)])
    unmatched_rows = [("http://a.test/x", "a.test", "/x", None, None)]
    assert_same_rows(apply_rules(pages, create_rules_df(spark, [])), unmatched_rows)
    with pytest.raises(ValueError, match="not deny"):
        apply_rules(pages, create_rules_df(spark, [Rule("deny", "test")]))
