"""Strict, fault-tolerant JSON parsing and serialization that runs entirely in the JVM."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.schemas import QUOTE_TYPES

# Schemas for `with_json_object`. A variant distinguishes a JSON null from a missing field.
GENERIC_OBJECT_TYPE = "map<string, variant>"
FETCH_METADATA_TYPE = "struct<symbol: variant, fetched_at: variant>"

# Regexes for the JSON number grammar.
INTEGER_PATTERN = r"-?(0|[1-9][0-9]*)"
NUMBER_PATTERN = INTEGER_PATTERN + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"

_PATTERNS_BY_TYPE = {"bigint": INTEGER_PATTERN, "double": NUMBER_PATTERN}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_NUMERIC_FIELDS = tuple(name for name in QUOTE_TYPES if name != "symbol")

# Randomized to prevent injection: input cannot close the `with_json_object` envelope early and forge the rest.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"


def full_match_sql(expr: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether `expr` fully matches the regex `pattern`."""
    return rf"{expr} RLIKE r'\A(?:{pattern})\z'"


def with_json_object(
    df: DataFrame, json_expr: str, schema: str, output_col: str = "document"
) -> DataFrame:
    """Parse `json_expr` into `output_col`; null unless the input is exactly one JSON object matching `schema`.

    `from_json` stops after the first value and would accept trailing garbage. To detect this, the input
    is wrapped as the first of two items in an envelope and accepted only if the second is the sentinel.
    The schema must allow a `symbol` field.
    """
    envelope = F.expr(
        f"""concat('{{"{_SENTINEL_FIELD}":[', {json_expr}, ',{{"symbol":"{_SENTINEL_FIELD}"}}]}}')"""
    )
    parsed = F.from_json(
        envelope,
        f"{_SENTINEL_FIELD} array<{schema}>, malformed string",
        _STRICT_JSON_OPTIONS,
    )
    items = f"{output_col}.{_SENTINEL_FIELD}"
    has_sentinel = f"size({items}) = 2 AND CAST(get({items}, 1)['symbol'] AS STRING) = '{_SENTINEL_FIELD}'"
    # The generator blocks predicate pushdown, which would otherwise repeat the parse.
    parsed_df = df.withColumn(output_col, F.explode_outer(F.array(parsed)))
    return parsed_df.withColumn(
        output_col,
        F.expr(
            f"IF({output_col}.malformed IS NULL AND {has_sentinel}, get({items}, 0), NULL)"
        ),
    )


def with_readable(df: DataFrame, json_col: str) -> DataFrame:
    """Add a `readable` flag that is true if `json_col` is exactly one JSON object, regardless of its fields."""
    parsed_df = with_json_object(df, json_col, "struct<symbol: string>", "readable")
    return parsed_df.withColumn("readable", F.expr("readable IS NOT NULL"))


def with_quote(
    df: DataFrame, json_col: str, numeric_fields: Sequence[str] = _NUMERIC_FIELDS
) -> DataFrame:
    """Parse `json_col` and add `readable`, `symbol` and the requested `numeric_fields`.

    Both quoted and unquoted numbers are accepted. A missing or mistyped field becomes null without
    affecting the others. Nearly all documents match the declared types; only the rest are reparsed
    with string fields.
    """
    typed_fields = ", ".join(
        [
            "symbol: variant",
            *(f"{name}: {QUOTE_TYPES[name]}" for name in numeric_fields),
        ]
    )
    string_fields = ", ".join(
        ["symbol: variant", *(f"{name}: string" for name in numeric_fields)]
    )
    df = with_json_object(df, json_col, f"struct<{typed_fields}>", "_typed")
    df = with_json_object(
        df,
        f"CASE WHEN _typed IS NULL THEN {json_col} END",
        f"struct<{string_fields}>",
        "_loose",
    )

    symbol = "coalesce(_typed.symbol, _loose.symbol)"
    field_exprs = {
        "readable": "_typed IS NOT NULL OR _loose IS NOT NULL",
        "symbol": f"CASE WHEN schema_of_variant({symbol}) = 'STRING' THEN CAST({symbol} AS STRING) END",
    }
    for name in numeric_fields:
        data_type = QUOTE_TYPES[name]
        is_number = full_match_sql(f"_loose.{name}", _PATTERNS_BY_TYPE[data_type])
        field_exprs[name] = (
            f"coalesce(_typed.{name}, CASE WHEN {is_number} THEN try_cast(_loose.{name} AS {data_type}) END)"
        )
    return df.selectExpr(
        "* EXCEPT (_typed, _loose)",
        *(f"{expr} AS {name}" for name, expr in field_exprs.items()),
    )


def decode(df: DataFrame, json_col: str) -> DataFrame:
    """Parse quotes like `with_quote`, keeping `json_col` only for malformed rows that need to be quarantined."""
    return with_quote(df, json_col).withColumn(
        json_col, F.expr(f"CASE WHEN NOT readable THEN {json_col} END")
    )


def encode() -> Column:
    """Serialize the row's quote fields to JSON, including null fields."""
    return F.to_json(F.struct(*QUOTE_TYPES), {"ignoreNullFields": "false"})


def merge_json_objects(left: Column, right: Column) -> Column:
    """Merge two JSON object strings. `left` must have at least one field and share no keys with `right`."""
    prefix = F.regexp_replace(left, r"\}\s*\z", "")
    suffix = F.regexp_replace(right, r"\A\s*\{\s*", "")
    return F.concat(prefix, F.when(suffix.startswith("}"), "").otherwise(","), suffix)
