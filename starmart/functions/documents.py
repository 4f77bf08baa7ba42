"""Validation and field extraction for JSON stored in string columns.

Spark's JSON functions accept single quotes and trailing text, reject deep nesting and long numbers, and reformat
decimals. These functions follow RFC 8259 with no depth or length limit and preserve tokens verbatim. Nearly all
documents are flat objects of plain strings, which take a regex-only fast path; the rest are parsed token by token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 8259 token patterns. Possessive quantifiers prevent the regex engine from recursing on long inputs.
_SPACE = r"[ \t\n\r]"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
_TOKEN = rf"{_STRING}|{_SCALAR}|[\[\]{{}},:]"

_NULL_DOCUMENT = rf"\A{_SPACE}*null{_SPACE}*\z"
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_MEMBER = f"{_PLAIN_STRING}: ?{_PLAIN_STRING}"
_FLAT_OBJECT = rf"\A\{{{_PLAIN_MEMBER}(?:, ?{_PLAIN_MEMBER})*+\}}\z"

# LL(1) parse table for RFC 8259: top stack symbol -> next token -> replacement symbols. Strings are encoded as " and
# other scalars as 0. V is a value, N a member name, A and O an array and object body, and a and o their tails.
_GRAMMAR = {
    "V": {'"': "", "0": "", "[": "A", "{": "O"},
    "A": {'"': "a", "0": "a", "[": "Aa", "{": "Oa", "]": ""},
    "a": {",": "Va", "]": ""},
    "O": {'"': ":Vo", "}": ""},
    "o": {",": "N:Vo", "}": ""},
    "N": {'"': ""},
    ":": {":": ""},
}


def is_valid_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value, or null for null input."""
    entries = [
        f"'{symbol}{token}', '{rhs}'"
        for symbol, rules in _GRAMMAR.items()
        for token, rhs in rules.items()
    ]
    parse_table = F.expr(f"map({', '.join(entries)})")

    def consume_token(stack: Column, token: Column) -> Column:
        production = F.try_element_at(
            parse_table, F.concat(F.substring(stack, 1, 1), token)
        )
        return F.concat(production, F.substr(stack, F.lit(2)))

    token_types = F.regexp_replace(F.regexp_replace(text, _STRING, '"'), _SCALAR, "0")
    final_stack = F.aggregate(
        F.split(F.regexp_replace(token_types, _SPACE, ""), ""),
        F.lit("V"),
        consume_token,
    )
    return text.rlike(_FLAT_OBJECT) | (
        text.rlike(rf"\A(?:{_SPACE}|{_TOKEN})*+\z") & final_stack.eqNullSafe("")
    )


def nullify_json_null(text: Column) -> Column:
    """Convert the JSON document ``null`` to SQL null, leaving other values unchanged."""
    return F.when(~text.rlike(_NULL_DOCUMENT), text)


def cast_json(text: Column) -> Column:
    """Return ``text`` unchanged if it is valid JSON other than the document ``null``; otherwise return null."""
    return F.when(is_valid_json(text), nullify_json_null(text))


def extract_json_fields(document: Column, keys: Sequence[str]) -> Column:
    """Extract the top-level ``keys`` of a valid JSON document into a struct.

    Strings are unescaped; other values are returned as their source tokens without whitespace. Duplicate keys resolve
    to the last occurrence. Missing keys, JSON nulls and non-object documents all yield null.
    """
    matches = [
        F.regexp_extract_all(document, F.lit(rf'[{{,] ?"\Q{key}\E": ?"([^"]*+)"'))
        for key in keys
    ]
    regex_fields = F.struct(
        *[
            F.try_element_at(values, F.lit(-1)).alias(key)
            for key, values in zip(keys, matches)
        ]
    )
    tokens = F.when(
        document.rlike(rf"\A{_SPACE}*+\{{"),
        F.regexp_extract_all(document, F.lit(_TOKEN), 0),
    )
    parsed_fields = F.struct(
        *[_extract_last_member(tokens, key).alias(key) for key in keys]
    )
    return F.when(document.rlike(_FLAT_OBJECT), regex_fields).otherwise(parsed_fields)


def is_localized(text: Column) -> Column:
    """Return whether ``text`` starts with ``{``, which indicates a JSON object keyed by language."""
    return text.startswith("{")


def extract_localized_text(text: Column, language: str = "en") -> Column:
    """Extract the ``language`` entry, or null if it is missing or the JSON is invalid. Plain text passes through."""
    entry = F.when(is_valid_json(text), extract_json_fields(text, [language])[language])
    return F.when(is_localized(text), entry).otherwise(text)


def _extract_last_member(tokens: Column, key: str) -> Column:
    """Return the value of the last top-level member named ``key`` in a tokenized object, as a string."""
    initial_state = F.expr(
        "named_struct('depth', 0, 'previous', '', 'inside', false, 'value', 'null')"
    )

    def consume_token(state: Column, token: Column) -> Column:
        is_top_level = state.depth == 1
        is_start = (
            is_top_level & (token == ":") & _unescape(state.previous).eqNullSafe(key)
        )
        in_value = state.inside & ~(is_top_level & token.isin(",", "}"))
        depth_delta = token.isin("[", "{").cast("int") - token.isin("]", "}").cast(
            "int"
        )
        value = (
            F.when(is_start, "")
            .when(in_value, F.concat(state.value, token))
            .otherwise(state.value)
        )
        fields = {
            "depth": state.depth + depth_delta,
            "previous": token,
            "inside": is_start | in_value,
            "value": value,
        }
        return F.struct(*[field.alias(name) for name, field in fields.items()])

    def finalize_value(state: Column) -> Column:
        return F.when(state.value.startswith('"'), _unescape(state.value)).when(
            state.value != "null", state.value
        )

    return F.aggregate(tokens, initial_state, consume_token, finalize_value)


def _unescape(json_string: Column) -> Column:
    unquoted = F.substr(json_string, F.lit(2), F.length(json_string) - 2)
    return F.when(
        json_string.contains("\\"), F.get_json_object(json_string, "$")
    ).otherwise(unquoted)
