"""Compare column expressions with Python's standard library on random and malformed input."""

import json
import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import odd_text
from tests.support.compare import collect_rows
from tests.support.plain_json import carrier_scan, parse_json_object, json_type
from tests.support.tables import create_df
from tillworks.functions import strict_json, times
from tillworks.functions.numbers import ntile_bucket, to_cents
from tillworks.functions.text import slug
from tillworks.functions.urls import form_decode, query_parameter
from tillworks.sources.carrier import parse_json_scans


def evaluate_expression(spark, type_name, values, expression):
    df = create_df(spark, f"value {type_name}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression))]


def random_strings(fragments, count=5000):
    rng = random.Random(4)
    return ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(count)]


def corrupt_json_samples(texts, count=20_000):
    """Sample the given JSON strings and apply up to two random mutations to each."""
    rng = random.Random(5)
    fragments = [*"{}[]\",:\\ \t\n\f01-+.eEu'/", "", "", "null", "true", '"a":', '\\"']
    samples = []
    for text in rng.choices([text for text in texts if text], k=count):
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.randrange(3) :]
            )
        samples.append(text)
    return samples


def test_json_object_validation_and_member_types_match_python(spark):
    nested = json.dumps({"a": [[{"b": [1.5, None, {"c": "]}\\"}]}], {}], "d\n": -1e-7})
    texts = corrupt_json_samples([*odd_text.PROPS, nested, nested])
    members = strict_json.parse_object("value")
    actual = evaluate_expression(
        spark, "STRING", texts, strict_json.member_types(members)
    )
    for text, types in zip(texts, actual):
        members = parse_json_object(text)
        assert (types is None) == (members is None), text
        expected = sorted(
            (key, json_type(value)) for key, value in (members or {}).items()
        )
        assert (
            sorted((entry["key"], entry["type"]) for entry in types or []) == expected
        ), text


def test_malformed_scan_line_parsing_matches_python(spark):
    lines = create_df(
        spark,
        "raw_line STRING",
        [(line,) for line in corrupt_json_samples(odd_text.JSON_LINES)],
    )
    for line, *fields in collect_rows(parse_json_scans(lines)):
        assert tuple(fields) == carrier_scan(line), line


def test_query_parameter(spark):
    def first_value(url):
        params = url.partition("#")[0].partition("?")[2].split("&")
        return (
            next((param[2:] for param in params if param.startswith("a=")), "") or None
        )

    urls = random_strings(["?", "?", "&", "#", "=", "a", "a=", "a=", "b", "\n"])
    actual = evaluate_expression(spark, "STRING", urls, query_parameter("value", "a"))
    assert actual == list(map(first_value, urls))


def test_form_decode(spark):
    def decode(value):
        try:
            invalid_escape = re.search("%(?![0-9A-Fa-f]{2})", value)
            return value if invalid_escape else unquote_plus(value, errors="strict")
        except UnicodeDecodeError:
            return value

    values = random_strings(
        ["%", "+", "-", "4", "é", "%C3", "%a9", "%ef%bf", "%BD", "%25", "�", "%F0%9F"]
    )
    assert evaluate_expression(spark, "STRING", values, form_decode("value")) == list(
        map(decode, values)
    )


def test_slug_preserves_unicode_letters(spark):
    slugs = evaluate_expression(
        spark, "STRING", [" Café—ΟΔΟΣ_ゾ 2½!", "?!"], slug("value")
    )
    assert slugs == ["café-οδος-ゾ-2½", ""]


def test_to_cents_rounds_half_away_from_zero(spark):
    amounts = [n / 1000 for n in range(-3000, 3000)] + [
        0.004999999999999999,
        2.0**52 / 100,
    ]
    expected = [
        int(Decimal(amount * 100).quantize(1, ROUND_HALF_UP)) for amount in amounts
    ]
    assert evaluate_expression(spark, "DOUBLE", amounts, to_cents("value")) == expected
    invalid_amounts = [None, float("nan"), float("inf"), float("-inf")]
    assert (
        evaluate_expression(spark, "DOUBLE", invalid_amounts, to_cents("value"))
        == [None] * 4
    )


@pytest.mark.parametrize("n_rows", [1, 7, 10, 23])
def test_ntile_bucket_matches_spark_ntile(spark, n_rows):
    df = spark.range(1, n_rows + 1)
    buckets = collect_rows(
        df.select(
            ntile_bucket("id", n_rows, 10), F.ntile(10).over(Window.orderBy("id"))
        )
    )
    assert all(actual == expected for actual, expected in buckets)


def test_timestamps_in_session_dst_gap_are_not_shifted(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 7)
    for expression, expected in [
        (times.truncate_to_hour("value"), datetime(2024, 3, 10, 2)),
        (times.week_of("value"), date(2024, 3, 4)),
        (times.epoch_micros("value"), 1_710_037_800_000_007),
        (times.from_instant(times.to_instant("value")), timestamp),
    ]:
        assert evaluate_expression(spark, "TIMESTAMP_NTZ", [timestamp], expression) == [
            expected
        ]
