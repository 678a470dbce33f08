"""Tests for JSON quote encoding and decoding, checked against Python's parser. Malformed inputs are synthetic."""

import json
import random
import re

from quotelake import schemas
from quotelake.operators.documents import decode, encode, with_quote, with_readable
from quotelake.operators.inventory import profile_fields
from tests.builders import document, objects, quote, collect_sorted_rows, table

VALUES = [
    *("null", "1", "-0.5", "1e3", "2.0", '"7"', '"7.5"'),
    *('" 7"', '"1,204"', '""', '"NaN"', "false", "[1]", '{"c": 9}'),
]
INVALID_JSON_OBJECTS = [
    *(
        "",
        " ",
        "7",
        "null",
        '"text"',
        "<html>",
        "[]",
        '[{"c": 1}]',
        '{"c": 1',
        '{"c": 1,}',
        "{'c': 1}",
        "{c: 1}",
    ),
    *(
        '{"c": NaN}',
        '{"c": 01}',
        '{"c": 1} x',
        '{"c": 1}{"c": 2}',
        '{"c": 1}, {"c": 2}',
        '{}], "seal": 2}',
    ),
    *(
        '{"symbol":"A","c":1}],"x":[0',
        '{"symbol":"A","c":1}],"items":[{"symbol":"B","c":2}',
    ),
    *('{},{}],"x":[0', "{},{}]}"),
]


def reference_parse_quote(text: str | None) -> tuple:
    """Parse `text` and return a tuple of the `readable` flag followed by the quote fields."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_number(value, target_type: type):
        if isinstance(value, str) and re.fullmatch(
            r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value
        ):
            value = json.loads(value)
        return target_type(value) if type(value) in (int, target_type) else None

    try:
        fields = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return False, *[None] * len(schemas.QUOTE_TYPES)
    symbol = fields["symbol"] if isinstance(fields.get("symbol"), str) else None
    prices = (
        parse_number(fields.get(name), float) for name in schemas.PRICE_COLUMN_MAP
    )
    return (
        True,
        symbol,
        *prices,
        *(parse_number(fields.get(name), int) for name in schemas.TIME_FIELDS),
    )


def random_text(rng: random.Random) -> str:
    names = rng.sample(
        [*schemas.QUOTE_TYPES, "C", "malformed", "seal", "items", "é"],
        rng.randrange(12),
    )
    text = (
        "{"
        + rng.choice([",", ",\n"]).join(
            f'"{name}": {rng.choice(VALUES)}' for name in names
        )
        + "}"
    )
    return text[: rng.randrange(len(text))] if rng.random() < 0.1 else text


def test_decoding_matches_strict_reference_parser(spark):
    rng = random.Random(1)
    texts = [
        None,
        *INVALID_JSON_OBJECTS,
        " {} ",
        document('é"📈 ', note="𝔁" * 50_000),
        document().replace(", ", ",\r\n"),
    ]
    texts += [random_text(rng) for _ in range(3_000)]
    df = table(spark, "id int, text string", enumerate(texts))

    expected = [
        (row_id, *reference_parse_quote(text)) for row_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            with_quote(df, "text"), "id", "readable", *schemas.QUOTE_TYPES
        )
        == expected
    )
    assert collect_sorted_rows(with_readable(df, "text"), "id", "readable") == [
        row[:2] for row in expected
    ]


def test_encode_decode_round_trip(spark):
    edge_case_quote = quote(
        'a"\\\n📈', 4_102_444_800, 0.1 + 0.2, d=-5e-324, h=1.7976931348623157e308
    )
    quotes_df = table(
        spark,
        schemas.QUOTE,
        [quote(), edge_case_quote, dict.fromkeys(schemas.QUOTE_TYPES)],
    )
    decoded_df = with_quote(quotes_df.select(encode().alias("text")), "text")
    assert collect_sorted_rows(decoded_df, *schemas.QUOTE_TYPES) == collect_sorted_rows(
        quotes_df
    )


def test_decode_keeps_raw_text_only_for_malformed_records(spark):
    df = table(spark, "text string", [(document(),), ('{"c": ',)])
    assert collect_sorted_rows(decode(df, "text"), "readable", "text") == [
        (False, '{"c": '),
        (True, None),
    ]


def test_profile_fields_classifies_each_value_once_and_counts_empty_documents(spark):
    bodies = [*(f'{{"c": {value}}}' for value in VALUES), "{}", '{"C": 1}', "[]"]
    profile_df = profile_fields(
        objects(spark, {str(i): body for i, body in enumerate(bodies)})
    )
    assert profile_df.columns == [
        "field",
        "documents",
        "nulls",
        "numbers",
        "quoted_numbers",
        "uncastable",
        "missing",
    ]
    assert collect_sorted_rows(profile_df) == [
        ("C", 1, 0, 1, 0, 0, 15),
        ("c", 14, 1, 4, 2, 7, 2),
    ]
