"""Expressions for validating, parsing and editing JSON strings.

Spark's JSON functions stop reading after the first complete value and accept single quotes and ``NaN``. To
check in the same parse that a string is exactly one object, a sentinel member is inserted before its last
brace: the parser sees the sentinel at the top level only if that brace closes the object. The sentinel's
value is a hash of the input, so the input cannot already contain it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_join,
    coalesce,
    concat,
    expr,
    get_json_object,
    json_object_keys,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

_WHITESPACE = r"[ \t\r\n]*"

# By default the parser also rejects valid JSON with very long numbers or strings, or with very deep nesting.
_NO_LIMIT_OPTIONS = ", ".join(
    f"'{limit}', '{2**31 - 1}'"
    for limit in ("maxNumLen", "maxStringLen", "maxNestingDepth")
)
_STRICT_OPTIONS = f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', {_NO_LIMIT_OPTIONS})"
_END_SENTINEL = "~end of text~"
_EMPTY_OBJECT = rf"^{_WHITESPACE}\{{{_WHITESPACE}\}}{_WHITESPACE}\z"
_ANY_STRING = r'"(?:[^"\\]+|\\.)*+"'
_VALID_CHARACTERS = r'(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_VALID_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?![0-9.eE+-])"
# Each match starts where the previous one ended and skips whole strings, so digits inside them are not modified.
_NEXT_NUMBER = rf'\G((?:[^"0-9-]+|{_ANY_STRING})*+)({_VALID_NUMBER})'
_TOKEN = rf'{_ANY_STRING}|[\[\]{{}},]|[^"\[\]{{}},]+'
# A Unicode noncharacter, reserved for internal use by applications.
_NUMBER_MARKER = "\ufdd0"


def insert_before_last_brace_sql(text: str, fragment: str) -> str:
    """Insert ``fragment`` before the brace that ends ``text``, ignoring whitespace. Return null if there is none."""
    # Fast path: most inputs end with the brace, and byte offsets avoid scanning for character boundaries.
    prefix = (
        f"IF(endswith({text}, '}}'), string(substr(binary({text}), 1, octet_length({text}) - 1)),"
        rf" regexp_substr({text}, r'(?s)^.*(?=\}}{_WHITESPACE}\z)'))"
    )
    return f"concat({prefix}, {fragment}, '}}')"


def _checksum_sql(text: str) -> str:
    return f"string(xxhash64({text}))"


def _from_json_with_sentinel_sql(text: str, fields: list[str]) -> str:
    with_sentinel = insert_before_last_brace_sql(
        text, f"""',"{_END_SENTINEL}":' || {_checksum_sql(text)}"""
    )
    schema = ", ".join([*fields, f"`{_END_SENTINEL}`: string"])
    return f"from_json({with_sentinel}, 'struct<{schema}>', {_STRICT_OPTIONS})"


def is_object_sql(text: str) -> str:
    """Return whether ``text`` is exactly one valid JSON object, ignoring whitespace. The result is never null."""
    sentinel_matches = f"{_from_json_with_sentinel_sql(text, [])}.`{_END_SENTINEL}` = {_checksum_sql(text)}"
    return f"coalesce({sentinel_matches}, {text} RLIKE r'{_EMPTY_OBJECT}', false)"


def parse_object_sql(text: str, fields: list[str]) -> str:
    """Parse ``text`` into a struct of the given ``name: type`` fields, or null if it is not one valid JSON object.

    The parser reports type mismatches and syntax errors in the same way. Only the few records that it flags
    as corrupt are parsed a second time to distinguish the two.
    """
    parsed = _from_json_with_sentinel_sql(text, [*fields, "_corrupt_record: string"])
    is_valid = f"_parsed.`{_END_SENTINEL}` = {_checksum_sql(text)} AND (_parsed._corrupt_record IS NULL OR {is_object_sql(text)})"
    # The lambda only binds the parsed value to a name, so that it is evaluated once.
    return f"transform(array({parsed}), _parsed -> IF({is_valid}, _parsed, NULL))[0]"


def preserve_number_literals_sql(
    value: str, text: str, fields: list[str], extract_value: Callable[[str], str]
) -> str:
    """Restore the number literals from ``text`` in ``value``, which ``extract_value`` reads from the parsed ``fields``.

    The parser converts numbers to doubles, which turns ``1.50`` into ``1.5``. The input is reparsed with every number
    encoded as a string, but only if the value starts with a digit, minus sign, bracket, brace or quote.
    """
    encoded = f"""regexp_replace({text}, r'{_NEXT_NUMBER}', '$1"{_NUMBER_MARKER}$2"')"""
    reparsed = extract_value(
        f"from_json({encoded}, 'struct<{', '.join(fields)}>', {_STRICT_OPTIONS})"
    )
    restored = (
        f"""regexp_replace({reparsed}, '"?{_NUMBER_MARKER}([-+.0-9eE]+)"?', '$1')"""
    )
    return f"""IF(contains('-0123456789[{{"', left({value}, 1)), {restored}, {value})"""


def contains_quoted(text: Column, word: str) -> Column:
    """Return whether ``text`` contains ``word`` in double quotes."""
    # Searching for the quoted word stops at every quote, so first rule out strings that lack the word.
    return text.contains(f'{word}"') & text.contains(f'"{word}"')


def top_level_keys(text: Column) -> Column:
    """Return a valid JSON object's keys, with a fallback because ``json_object_keys`` is null past its fixed limits."""
    return coalesce(
        json_object_keys(text), transform(_split_members(text), _extract_key)
    )


def has_key(text: Column, key: str) -> Column:
    """Return whether a valid JSON object has the top-level ``key`` (a plain word), even if its value is null."""
    may_contain_key = contains_quoted(text, key) | text.contains("\\u00")
    return may_contain_key & array_contains(top_level_keys(text), key)


def drop_key(text: Column, key: str) -> Column:
    """Remove the top-level ``key`` from a valid JSON object. Inputs without the key are returned unchanged."""
    remaining = F.filter(
        _split_members(text), lambda member: _extract_key(member) != key
    )
    return when(
        has_key(text, key), concat(lit("{"), array_join(remaining, ","), lit("}"))
    ).otherwise(text)


def _split_members(text: Column) -> Column:
    """Split a valid, non-empty JSON object into its top-level members, preserving their original text."""

    def scan_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        offset = acc["length"] + length(token)
        split_offsets = when(
            (depth == 0) & (token == ","), array_append(acc["cuts"], offset)
        ).otherwise(acc["cuts"])
        return struct(
            depth.alias("depth"), offset.alias("length"), split_offsets.alias("cuts")
        )

    def slice_members(acc: Column) -> Column:
        starts = F.slice(acc["cuts"], 1, size(acc["cuts"]) - 1)
        return transform(
            starts,
            lambda start, i: body.substr(start + 1, acc["cuts"][i + 1] - start - 1),
        )

    body = concat(regexp_extract(text, r"(?s)\{(.*)\}", 1), lit(","))
    initial_state = expr(
        "CAST(struct(0, 0, array(0)) AS struct<depth: int, length: int, cuts: array<int>>)"
    )
    return aggregate(
        regexp_extract_all(body, lit(_TOKEN), 0),
        initial_state,
        scan_token,
        slice_members,
    )


def _extract_key(member: Column) -> Column:
    return get_json_object(regexp_extract(member, _ANY_STRING, 0), "$")


def quote_numbers(text: Column) -> Column:
    """Quote every number so that a parser returns its literal text (``3.50``) instead of its numeric value."""
    return regexp_replace(text, _NEXT_NUMBER, '$1"$2"')


def mask_values(text: Column) -> Column:
    """Mask string values as ``"0"`` and numeric values as ``0``, so that structurally similar payloads compare equal.

    Keys, types and syntax errors are preserved: a quote after a letter or digit must be a closing quote, so the colon
    after it is never inside a string. Values whose keys end otherwise, and direct array elements, are not masked.
    """
    value_pattern = rf'(?:("){_VALID_CHARACTERS}"|{_VALID_NUMBER})'
    return regexp_replace(
        text, rf'":(?<=\w":){_WHITESPACE}{value_pattern}', r'":$1\0$1'
    )
