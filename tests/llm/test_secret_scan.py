"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import get_physical_plan
from tests.support.tables import read_table_rows
from tillworks.llm.queries import secret_findings
from tillworks.llm.secret_scan import BASE_RULES, PREFIX_RULES, Rule, scan_secrets
from tillworks.llm.trigrams import Query, find_candidates, trigram_index, trigram_query

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_spans(text):
    rules = [
        ("assign", f"(?ai){ASSIGNMENT_PATTERN}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 16)]
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_row(scanned_df):
    return [
        (*row, [tuple(span.values()) for span in spans])
        for *row, spans in collect_rows(scanned_df)
    ]


def matches_query(query, text):
    if not isinstance(query, Query):
        return query is None or query in text.lower()
    return {"all": all, "any": any}[query.needs](
        matches_query(subquery, text) for subquery in query.parts
    )


def test_secret_findings_match_full_scan_on_sample_data(spark, sample_dir):
    expected = []
    for row in read_table_rows(sample_dir("sf0.01"), "documents"):
        spans = reference_spans(row["text"])
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (row["doc_id"], *counts, sha256(spans_str.encode()).hexdigest())
        )
    assert any(n_assign and n_hex for _, n_assign, _, n_hex, _ in expected)
    findings_df = secret_findings(spark, sample_dir("sf0.01"))
    assert_same_rows(findings_df.drop("spans"), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(findings_df))


def test_spans_match_full_scan_on_edge_case_rows(spark, no_broadcasts):
    rng = random.Random(1)
    fragments = (
        "token ToKen toKen api_key APIKEY passwd secret = : ' \" AKIA 0123456789AB 😀 İ"
    )
    fragments = [*fragments.split(), "deadbeef", " ", "\n", " = '", "abcdefghijkl"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=password: abcdefghijklmnop",
        "😀 secret=0123456789abcdef " * 20_000,
    ]
    rows = [(rng.choice([None, -5, i]), text, i) for i, text in enumerate(texts)]
    rows += rows[:20]
    assert {span[0] for text in texts for span in reference_spans(text)} == {
        "assign",
        "access",
        "hex",
    }
    scanned_df = scan_secrets(documents(spark, rows, ", hit INT"), BASE_RULES)
    assert_same_rows(
        spans_by_row(scanned_df), [(*row, reference_spans(row[1])) for row in rows]
    )


def test_full_trigram_index_supports_any_rule(spark):
    rows = [(1, "see ghp_" + "Z" * 36), (5000, "GHP_ only"), (2, "nothing"), (3, None)]
    docs_df = documents(spark, rows)
    index_df = trigram_index(docs_df)
    queries = {rule.kind: trigram_query(rule.pattern) for rule in PREFIX_RULES}
    assert_same_rows(
        find_candidates(index_df, queries),
        [(1, ["github_token"]), (5000, ["github_token"])],
    )
    findings_df = (
        scan_secrets(docs_df, PREFIX_RULES, index_df)
        .where("size(secrets) > 0")
        .drop("text")
    )
    assert spans_by_row(findings_df) == [(1, [("github_token", 4, 44)])]


def test_rule_without_required_trigrams_falls_back_to_full_scan(spark):
    scanned_df = scan_secrets(
        documents(spark, [(1, "é 1234 5")]), [Rule("pin", r"\p{Digit}+", 4)]
    )
    assert spans_by_row(scanned_df) == [(1, "é 1234 5", [("pin", 2, 6)])]


@pytest.mark.parametrize(
    "pattern, trigrams",
    [
        ("AKIA[A-Z0-9]+", {"aki", "kia"}),
        ("ab[cd]e", {"abc", "bce", "abd", "bde"}),
        (r"(abc)+\d*xyz", {"abc", "xyz"}),
        ("abcd?", {"abc"}),
        ("[0-9a-f]{16,}", None),
        ("abc|de", None),
        ("(abc)*", None),
        ("a[^b]c", None),
    ],
)
def test_trigram_query_extracts_required_trigrams(pattern, trigrams):
    query = trigram_query(pattern)
    assert (query and query.trigrams()) == trigrams


PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "cab", "é", "[ab]", "[^a]", "[a-c]", "."]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )
