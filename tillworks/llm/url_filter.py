"""Allow or block pages by URL, using a matching rule or falling back to a trained model."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.columns import null_to_empty, unique_column_name
from tillworks.llm.joins import broadcast_if_small
from tillworks.llm.url_lists import match_longest_rules
from tillworks.llm.url_model import UrlModel, fit_url_model
from tillworks.sources.workspace import materialize_with_metrics, delete_scratch_tables

ALLOW, BLOCK = "allow", "block"
THRESHOLD = 0.5

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A ``verdict`` for URLs on a lowercase ``host`` or its subdomains under a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


# A short list of rules, compiled into one expression, or a DataFrame of any size with Rule's fields.
Rules = Sequence[Rule] | DataFrame


def apply_rules(pages: DataFrame, rules: Rules) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and
    the path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A
    rule's name is its host plus its path. The longest name wins, and ties go to a blocking rule.
    Rule and verdict are null if nothing matches. In a rules DataFrame, rows with nulls are ignored.
    """
    pages = pages.withColumns(dict(zip(("host", "path"), _host_and_path())))
    matched, match_col = _with_matched_rule(pages, rules, F.col("host"), F.col("path"))
    return matched.withColumns(
        {field: F.col(match_col)[field] for field in ("rule", "verdict")}
    ).drop(match_col)


def fit_model_from_rules(pages: DataFrame, rules: Rules) -> UrlModel:
    """Fit a URL model, using all pages that match a rule as labelled examples."""
    labelled = apply_rules(pages.select("url"), rules)
    return fit_url_model(labelled.withColumn("rejected", F.col("verdict") == BLOCK))


def classify_urls(
    pages: DataFrame, rules: Rules, model: UrlModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Apply the rules, add the model's ``evidence`` and ``block_chance``, and fill null verdicts.

    A page that matches no rule is blocked if ``block_chance`` exceeds ``threshold``. Null and empty
    URLs have neutral evidence. Each row is classified by its URL alone. A shuffle is only needed if
    ``rules`` is a DataFrame.
    """
    evidence = model.contrast.column(pages.sparkSession, F.col("url"))
    prediction = F.when(F.col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    return (
        apply_rules(pages, rules)
        .withColumn("evidence", evidence)
        .withColumn("block_chance", model.chance(F.col("evidence")))
        .withColumn("verdict", F.coalesce("verdict", prediction))
    )


def drop_blocked(
    pages: DataFrame, rules: Rules, model: UrlModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, unchanged."""
    block_prob = model.chance(model.contrast.column(pages.sparkSession, F.col("url")))
    matched, match_col = _with_matched_rule(pages, rules, *_host_and_path())
    return matched.filter(
        F.coalesce(F.col(match_col)["verdict"] == ALLOW, block_prob <= threshold)
    ).drop(match_col)


def _host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _with_matched_rule(
    pages: DataFrame, rules: Rules, host: Column, path: Column
) -> tuple[DataFrame, str]:
    """Add a struct of the matching rule and verdict. Return the DataFrame and the column name."""
    match_col = unique_column_name(pages, "ruling")
    if not isinstance(rules, DataFrame):
        return pages.withColumn(match_col, _match_rule(rules, host, path)), match_col
    rules, metrics = materialize_with_metrics(
        rules.selectExpr("host AS domain", "path AS prefix", "verdict")
        .dropna()
        .distinct(),
        n_labels=F.max(F.size(F.split("domain", r"\."))),
        unknown=F.max(F.when(~F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))),
    )
    _validate_verdicts({metrics["unknown"]} - {None})
    address = F.struct(host.alias("host"), path.alias("path"))
    address_col = unique_column_name(pages, "address")
    addresses = pages.select(address.alias("address"))
    matches = broadcast_if_small(
        match_longest_rules(addresses, rules, metrics["n_labels"] or 1).toDF(
            address_col, match_col
        )
    )
    delete_scratch_tables(rules)
    return (
        pages.join(matches, address == F.col(address_col), "left").drop(address_col),
        match_col,
    )


def _validate_verdicts(verdicts: set[str]) -> None:
    if unknown := verdicts - {ALLOW, BLOCK}:
        raise ValueError(
            f"a verdict is {ALLOW} or {BLOCK}, not {', '.join(sorted(unknown))}"
        )


def _match_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    _validate_verdicts({rule.verdict for rule in rules})

    def build_match_expr(rule: Rule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        result = F.struct(name.alias("rule"), verdict.alias("verdict"))
        return F.when(host_matches & path.startswith(rule.path), result)

    ranked_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    no_match = F.lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    return F.coalesce(*map(build_match_expr, ranked_rules), no_match)
