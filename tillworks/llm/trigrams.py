"""Build an inverted trigram index and translate regular expressions into Boolean queries on it.

See Cox, "Regular expression matching with a trigram index", 2012. Texts and queries are both
lowercased, so one index serves both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from itertools import groupby
from re import _parser as syntax
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.columns import null_to_empty

# A subpattern that can match more strings than this is treated as matching anything.
MAX_STRINGS = 16
# Posting lists are split into ranges of 2^12 ids to avoid oversized rows for common trigrams.
RANGE_BITS = 12

REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


class Query(NamedTuple):
    """A Boolean AND (``all``) or OR (``any``) of trigrams and nested queries."""

    needs: Literal["all", "any"]
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *([p] if isinstance(p, str) else p.trigrams() for p in self.parts)
        )


def trigram_query(pattern: str) -> Query | None:
    """Return a query that every matching text satisfies, or None if no trigram is required.

    The pattern must have the same semantics in Java and Python. Returns None if Python cannot
    parse it.
    """
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return None


def index_id() -> Column:
    """Return the id under which a document is indexed. Collisions only add extra candidates."""
    return F.coalesce("doc_id", F.xxhash64("text"))


def trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build posting lists: the ``doc_ids`` for each ``trigram`` and ``id_range``.

    Pass ``trigrams`` to index only those. Omit it to build an index that supports any query.
    """
    trigram_pattern = "..." if trigrams is None else _alternation_pattern(trigrams)
    matches = F.regexp_extract_all(
        F.lower(null_to_empty("text")), F.lit(f"(?s)(?=({trigram_pattern}))")
    )
    return (
        docs.select(index_id().alias("id"), F.array_distinct(matches).alias("found"))
        .select("id", F.explode_outer("found").alias("trigram"))
        .dropna()
        .groupBy("trigram", F.shiftright("id", RANGE_BITS).alias("id_range"))
        .agg(F.collect_set("id").alias("doc_ids"))
    )


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``id`` that satisfies any query, with the ``names`` of the matching queries."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "doc_ids")))
    query_results = [
        F.struct(
            F.lit(name).alias("name"),
            _matching_ids(query, F.col("postings")).alias("ids"),
        )
        for name, query in queries.items()
    ]
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("id_range")
        .agg(postings.alias("postings"))
        .select("id_range", F.inline(F.array(*query_results)))
        .select("id_range", "name", F.explode("ids").alias("id"))
        .groupBy("id_range", "id")
        .agg(F.collect_set("name").alias("names"))
        .drop("id_range")
    )


def _matching_ids(query: Query | str, postings: Column) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.try_element_at(postings, F.lit(query)), F.array())
    combine = F.array_intersect if query.needs == "all" else F.array_union
    return reduce(combine, (_matching_ids(part, postings) for part in query.parts))


def _alternation_pattern(trigrams: Iterable[str]) -> str:
    """Build a regex for the trigrams, grouped so that each first character is tested only once."""
    return "|".join(
        re.escape(first)
        + "(?:"
        + "|".join(re.escape(trigram[1:]) for trigram in group)
        + ")"
        for first, group in groupby(sorted(trigrams), lambda trigram: trigram[0])
    )


def _sequence_query(items: Iterable[tuple]) -> Query | None:
    """Expand runs of items into at most ``MAX_STRINGS`` literals each and AND their queries."""
    clauses, run_strings = [], {""}
    for item in items:
        strings = _strings(item)
        extended = _concat_product(run_strings, strings)
        if extended is None:
            clauses.append(_strings_query(run_strings))
        if strings is None:
            clauses.append(_item_query(item))
        run_strings = extended or strings or {""}
    return _all_of([*clauses, _strings_query(run_strings)])


def _item_query(item: tuple) -> Query | None:
    opcode, value = item
    if opcode is syntax.SUBPATTERN:
        return _sequence_query(value[-1])
    if opcode is syntax.BRANCH:
        return _any_of([_sequence_query(branch) for branch in value[1]])
    if opcode in REPEAT_OPCODES and value[0] > 0:
        return _sequence_query(value[2])
    return None


def _strings_query(strings: set[str]) -> Query | None:
    minimal_strings = sorted(
        s for s in strings if not any(other in s for other in strings - {s})
    )
    return _any_of(
        [_all_of([s[i : i + 3] for i in range(len(s) - 2)]) for s in minimal_strings]
    )


def _all_of(parts: list) -> Query | None:
    parts = tuple(dict.fromkeys(part for part in parts if part is not None))
    return Query("all", parts) if parts else None


def _any_of(parts: list) -> Query | None:
    return None if None in parts else Query("any", tuple(parts))


def _strings(item: tuple) -> set[str] | None:
    """Return the lowercased strings an item can match, or None if too many or non-ASCII."""
    opcode, value = item
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is syntax.RANGE:
        return _union(
            _strings((syntax.LITERAL, c)) for c in range(value[0], value[1] + 1)
        )
    if opcode is syntax.IN:
        return _union(map(_strings, value))
    if opcode is syntax.SUBPATTERN:
        return _sequence_strings(value[-1])
    if opcode is syntax.BRANCH:
        return _union(map(_sequence_strings, value[1]))
    if opcode in REPEAT_OPCODES and value[1] <= MAX_STRINGS:
        return _union(
            _sequence_strings([*value[2]] * n) for n in range(value[0], value[1] + 1)
        )
    return {""} if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else None


def _sequence_strings(items: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_product, map(_strings, items), {""})


def _concat_product(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > MAX_STRINGS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    strings = set()
    for alternative in alternatives:
        if alternative is None or len(strings := strings | alternative) > MAX_STRINGS:
            return None
    return strings
