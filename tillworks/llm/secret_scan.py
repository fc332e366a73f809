"""Scan texts for credentials, using a trigram index to prefilter the candidates for each rule.

Everything runs as Spark SQL expressions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.columns import (
    bind_once,
    null_to_empty,
    cumulative_sums,
    unique_column_name,
)
from tillworks.llm.joins import broadcast_if_small
from tillworks.llm.trigrams import (
    find_candidates,
    index_id,
    trigram_index,
    trigram_query,
)


class Rule(NamedTuple):
    """A detection rule for one kind of secret. ``pattern`` must not match the empty string.

    Matches are leftmost and non-overlapping. Matches whose capture ``group`` is shorter than
    ``min_chars`` are then dropped.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_chars=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Published credential formats that are identified by a fixed prefix.
PREFIX_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + PREFIX_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each full match.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are ordered by
    start, then by rule; a null or empty text has none. Each row is verified against its own text,
    so ids may be null or duplicated.

    Pass a stored ``trigram_index`` of the same documents to reuse it. Otherwise one is built for
    the trigrams that the rules need. A rule with no required trigrams is run on every text.
    """
    queries = {
        rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))
    }
    if len({rule.kind for rule in rules}) < max(1, len(rules)):
        raise ValueError(
            "there must be at least one rule, and each needs a kind of its own"
        )
    candidate_col = unique_column_name(docs, "hit")
    if queries:
        if index is None:
            index = trigram_index(
                docs, set().union(*(q.trigrams() for q in queries.values()))
            )
        candidates = broadcast_if_small(
            find_candidates(index, queries).select(F.struct("*").alias(candidate_col))
        )
        docs = docs.join(candidates, index_id() == F.col(f"{candidate_col}.id"), "left")

    def apply_rule(rule_index: int, rule: Rule) -> Column:
        spans = _spans(null_to_empty("text"), rule_index, rule)
        if rule.kind in queries:
            spans = F.when(F.array_contains(f"{candidate_col}.names", rule.kind), spans)
        return F.coalesce(spans, F.array())

    spans = F.sort_array(
        F.concat(*(apply_rule(*indexed_rule) for indexed_rule in enumerate(rules)))
    )
    secrets = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", secrets).drop(candidate_col)


def _spans(text: Column, rule_index: int, rule: Rule) -> Column:
    """Return a rule's spans, or null if nothing matches.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """

    def extract_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(rule.pattern), group), F.length
        )

    def build_span(length: Column, end: Column) -> Column:
        return F.struct(
            (end - length).alias("start"),
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            end.alias("end"),
        )

    def locate_matches(lengths: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(lengths))
        ends = cumulative_sums(
            F.zip_with(gaps, lengths, lambda gap, length: F.length(gap) + length)
        )
        nullable_spans = F.zip_with(
            F.zip_with(lengths, ends, build_span),
            extract_lengths(rule.group) if rule.group else lengths,
            lambda span, length: F.when(length >= rule.min_chars, span),
        )
        return F.when(
            F.size(lengths) > 0, F.filter(nullable_spans, lambda span: span.isNotNull())
        )

    return bind_once(extract_lengths(0), locate_matches)
