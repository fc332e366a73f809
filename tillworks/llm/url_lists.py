"""Match URL addresses against a rules table of any size, such as a public blocklist.

Matching uses only equi-joins. Each address is expanded to the domain suffixes of its host, and for
each domain its path is truncated to every prefix length in that domain's rules. This avoids a cross
product between the pages of a hot host and all of that host's rules.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.lookup import lookup


def match_longest_rules(
    addresses: DataFrame, rules: DataFrame, max_labels: int
) -> DataFrame:
    """Return each matched ``address`` (host and path) with its ``ruling`` (rule and verdict).

    ``rules`` has a ``domain``, a path ``prefix`` and a ``verdict``, and no domain may have more
    than ``max_labels`` labels. The rule with the longest name (domain plus prefix) wins, and ties
    go to the lexicographically greatest verdict.
    """
    host = F.col("address.host")
    path = F.col("address.path")
    dot = F.lit(".")
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(max_labels))
    )
    domains = F.transform(
        depths, lambda n: F.call_function("substring_index", host, dot, -n)
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    address_domains = addresses.distinct().withColumn("domain", F.explode(domains))
    address_domains = lookup(address_domains, prefix_lengths, ["domain"])

    exploded = address_domains.withColumn(
        "cut", F.explode(F.filter("lengths", lambda n: n <= F.length(path)))
    )
    candidates = exploded.select(
        "address", "domain", F.left(path, F.col("cut")).alias("prefix")
    )
    rule_name = F.concat("domain", "prefix")
    precedence = F.struct(F.length(rule_name), "verdict", "domain")
    best_match = F.max_by(
        F.struct(rule_name.alias("rule"), "verdict"), precedence
    ).alias("ruling")
    return (
        lookup(candidates, rules, ["domain", "prefix"])
        .groupBy("address")
        .agg(best_match)
    )
