"""Tests for payload parsing and validation. The invalid payloads are synthetic."""

import json
import math
import random
from collections import Counter
from contextlib import suppress

import pytest

from tests.helpers import assert_rows_equal, bronze, collect_rows, get_physical_plan
from tickflow.operators import quality, refine, rejects
from tickflow.queries.dataset import BRONZE_TRADES
from tickflow.schemas import PAYLOAD_SCHEMA, schema

VALID_FIELDS = {
    "trade_id": '"t1"',
    "symbol": '"A"',
    "price": "1.5",
    "volume": "2",
    "timestamp": '"2024-01-01T00:00:01.123456"',
}
PARSED_FIELDS = {
    "trade_id": "t1",
    "symbol": "A",
    "price": 1.5,
    "volume": 2,
    "timestamp": 1.123456,
}

# Each case is (key, JSON text or None to omit the key, parsed value, reject reason).
FIELD_CASES = [
    ("price", "7", 7.0, None),
    ("price", "1e2", 100.0, None),
    ("price", "NaN", math.nan, None),
    ("price", "Infinity", math.inf, None),
    ("price", "0", 0.0, "non_positive_price"),
    ("price", "-1.5", -1.5, "non_positive_price"),
    ("price", "-Infinity", -math.inf, "non_positive_price"),
    ("price", "null", None, "missing_price"),
    ("price", None, None, "missing_price"),
    ("price", '"1.5"', None, "missing_price"),
    ("price", '"NaN"', None, "missing_price"),
    ("price", '"-Infinity"', None, "missing_price"),
    ("price", "true", None, "missing_price"),
    ("price", '{"price": 3}', None, "missing_price"),
    ("volume", "-2", -2, None),
    ("volume", "2.5", None, None),
    ("volume", '"2"', None, None),
    ("volume", "3000000000", None, None),
    ("symbol", None, None, None),
    ("symbol", r'" a\u00e9\t\" "', ' aé\t" ', None),
    ("trade_id", "12", "12", None),
    ("venue", '"X"', None, None),
    ("PRICE", "-1", None, None),
    ("timestamp", '"2024-01-01T00:00:01"', 1, None),
    ("timestamp", '"2024-01-01T00:00:01Z"', 1, None),
    ("timestamp", '"2024-01-01T02:00:01+02:00"', 1, None),
    ("timestamp", '"2023-12-31T20:30:01.5-03:30"', 1.5, None),
    ("timestamp", '"2024-03-10T02:30:00"', 69 * 86_400 + 9_000, None),
    ("timestamp", '"2024-02-30T00:00:00"', None, None),
    ("timestamp", '"nope"', None, None),
    ("timestamp", '"07:57:11"', None, None),
    ("timestamp", "2024", None, None),
    ("timestamp", "1704067200", None, None),
]

PAYLOAD_CASES = [
    (None, "empty_payload"),
    ("", "empty_payload"),
    (" \t\r\n", "empty_payload"),
    ("oops", "malformed_json"),
    ("17", "malformed_json"),
    ("null", "malformed_json"),
    ('{"price": 1.5, "volume": 2', "malformed_json"),
    ('[{"price": 1.5}]', "malformed_json"),
    ("{'price': 1.5}", "malformed_json"),
    ('{"price": 1.5} and more', "malformed_json"),
    ('{"price": 1.5}{"price": 2}', "malformed_json"),
    ('{"price": 1.5},{"price": 2}', "malformed_json"),
    ('{"price": 1.5},{"price": 2}]', "malformed_json"),
    ('{"price": 1.5},null]', "malformed_json"),
    ('{"price": 1.5}]', "malformed_json"),
    ('{"price": 1.5,}', "malformed_json"),
    ("[" * 5_000, "malformed_json"),
    ("{}", "missing_price"),
    ('{"volume": NaN}', "missing_price"),
]


def make_payload(**overrides):
    fields = {**VALID_FIELDS, **overrides}
    return (
        "{"
        + ", ".join(f'"{key}": {text}' for key, text in fields.items() if text)
        + "}"
    )


def parse_and_validate(spark, payloads):
    """Return the five parsed fields and the reject reason for each payload, in input order."""
    parsed_df = refine.with_trade_columns(
        refine.with_reject_reason(bronze(spark, payloads))
    )
    columns = "trade_id", "symbol", "price", "volume", "trade_timestamp", "reason"
    return collect_rows(parsed_df.orderBy("kafka_ingest_time"), *columns)


@pytest.fixture(scope="module")
def judged(spark):
    payloads = [make_payload(**{key: text}) for key, text, _, _ in FIELD_CASES]
    payloads += [text for text, _ in PAYLOAD_CASES]
    return dict(zip(payloads, parse_and_validate(spark, payloads), strict=True))


@pytest.mark.parametrize(("key", "text", "value", "reason"), FIELD_CASES)
def test_fields_are_parsed_independently(judged, key, text, value, reason):
    expected = [
        value if name == key else default for name, default in PARSED_FIELDS.items()
    ]
    assert_rows_equal([judged[make_payload(**{key: text})]], [(*expected, reason)])


@pytest.mark.parametrize(
    ("text", "reason"), PAYLOAD_CASES, ids=lambda value: repr(value)[:40]
)
def test_invalid_payloads_parse_to_nulls(judged, text, reason):
    assert judged[text] == (None, None, None, None, None, reason)


@pytest.fixture(scope="module")
def texts():
    """Return payloads fuzzed with a few random character insertions, deletions or replacements."""
    rng, fuzzed_payloads = random.Random(1), []
    for _ in range(20_000):
        text = make_payload(
            symbol=rng.choice(['"A"', '[1, "x"]']),
            price=rng.choice(["1.5", "NaN", "10"]),
            route=rng.choice([None, '{"hops": [1, "a"]}']),
        )
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice([*'{}[]",:\\ \t-.0e', ""])
            text = text[:position] + replacement + text[position + rng.randint(0, 2) :]
        fuzzed_payloads.append(text)
    return fuzzed_payloads


def test_validation_matches_strict_parser_on_fuzzed_payloads(spark, texts):
    def get_expected_reason(text):
        try:
            price = json.loads(text).get("price")
        except (ValueError, AttributeError):
            return "malformed_json"
        if type(price) not in (int, float):
            return "missing_price"
        return "non_positive_price" if price <= 0 else None

    actual = dict(
        zip(texts, (row[-1] for row in parse_and_validate(spark, texts)), strict=True)
    )
    assert actual == {text: get_expected_reason(text) for text in texts}
    valid_rows = collect_rows(
        refine.to_silver(bronze(spark, texts)), "ingest_timestamp"
    )
    assert_rows_equal(
        valid_rows,
        [(i,) for i, text in enumerate(texts) if get_expected_reason(text) is None],
    )


def test_long_payloads_are_fully_parsed(spark):
    payload = json.dumps(
        {"note": 'a "quote" ' * 50_000, "price": math.nan, "symbol": "Z"}
    )
    assert_rows_equal(
        parse_and_validate(spark, [payload]), [(None, "Z", math.nan, None, None, None)]
    )


def test_added_fields_are_parsed_from_top_level_only(spark):
    payloads = [
        make_payload(venue='" x"'),
        make_payload(venue="17"),
        make_payload(route='{"venue": "X"}'),
    ]
    extended_df = refine.to_silver(
        bronze(spark, payloads), schema(PAYLOAD_SCHEMA, venue="string")
    )
    assert_rows_equal(extended_df.select("venue"), [(" x",), ("17",), (None,)])


def test_silver_parses_once_and_never_shuffles(spark, data_dir):
    plan = get_physical_plan(refine.to_silver(BRONZE_TRADES.read(spark, data_dir)))
    assert plan.count("StructField(volume") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_repairs_quoted_prices_and_array_wrapped_payloads(spark):
    nested_array = f"[{make_payload()}]"
    double_encoded = json.dumps(make_payload())
    payloads = [
        make_payload(price='"2.50"'),
        make_payload(price='"007"'),
        *[
            make_payload(price=p)
            for p in ('"-2"', '"2."', '"1e3"', '"0.0"', r'"2\n"', '"٣"', "9")
        ],
        f"[{make_payload(price='3')}, 4, {make_payload(price='NaN')}, {nested_array}, {double_encoded}]",
        f"""[{make_payload(price='"5"')}, {make_payload(price='"NaN"')}, {make_payload(price="0")}]""",
        f"[{make_payload()}",
        f"[{make_payload()}] and more",
    ]
    repaired_df = rejects.repair_dead_letters(
        refine.to_dead_letters(bronze(spark, payloads))
    )
    assert_rows_equal(
        repaired_df.select("symbol", "price", "trade_timestamp", "repair"),
        [
            ("A", 2.5, 1.123456, "quoted_price"),
            ("A", 7.0, 1.123456, "quoted_price"),
            ("A", 3.0, 1.123456, "array_wrapped"),
            ("A", math.nan, 1.123456, "array_wrapped"),
        ],
    )


def test_schema_drift(spark):
    payloads = [
        '{"price": "1", "price": NaN, "a": {"b": 1, "b": 2}, "": [], "s\\"": null}',
        '{"price": 2, "symbol": "{", "Price": false, "volume": "true"}',
        '{"cut": 1',
        "[1]",
    ]
    drift_df = quality.schema_drift(bronze(spark, payloads))
    assert_rows_equal(
        drift_df.drop("ingest_date"),
        [
            ("price", "number", 2, 0, True),
            ("a", "object", 1, 0, False),
            ("", "array", 1, 0, False),
            ('s"', "null", 1, 0, False),
            ("symbol", "string", 1, 1, True),
            ("Price", "boolean", 1, 1, False),
            ("volume", "string", 1, 1, False),
        ],
    )


def test_schema_drift_matches_strict_parser_on_fuzzed_payloads(spark, texts):
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    expected = Counter()
    for text in texts:
        with suppress(ValueError, AttributeError):
            fields = json.loads(text).items()
            expected.update(
                (key, json_types.get(type(value), "number")) for key, value in fields
            )
    drift_df = quality.schema_drift(bronze(spark, texts))
    counts = collect_rows(drift_df, "field_name", "json_type", "payload_count")
    assert {(key, json_type): count for key, json_type, count in counts} == expected
