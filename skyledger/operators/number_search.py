"""Regex prefilter that rules out malformed numbers in JSON strings without parsing them."""

from __future__ import annotations

import re
from collections.abc import Collection

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from skyledger.operators.json_fields import DOUBLE, INT, Field

# Matches the start of a JSON value that is neither null nor an optionally quoted number, or that might overflow.
_NOT_SHORT_NUMBER_PATTERN = r'[^-0-9"n\s]|"[^-0-9]|"-[^0-9]|"?-?[0-9]{10}'
# Match values that start as a number but continue with anything other than digits (or a decimal point for DOUBLE).
_SUSPECT_SUFFIX_PATTERNS = {
    INT: r'-?[0-9]+[.eE]|"-?[0-9]+[^0-9"]',
    DOUBLE: r'-?[0-9.]+[eE]|"-?[0-9]+(?:[^0-9."]|\.[0-9]*[^0-9"])',
}


def may_hold_malformed_number(text: Column, fields: Collection[Field]) -> Column:
    """Flag JSON strings in which a field may be a malformed number, with no false negatives and few false positives.

    A string is ruled out if every occurrence of the fields' keys, at any depth, holds null or a plain number. The
    keys must be ASCII words, and a string that escapes any of their characters is always flagged.
    """
    patterns, key_chars = [], set()
    for field_type, suffix_pattern in _SUSPECT_SUFFIX_PATTERNS.items():
        keys = [
            field.path.rpartition(".")[2]
            for field in fields
            if field.kind == field_type
        ]
        key_chars.update(*keys)
        patterns.append(
            rf'"(?:{"|".join(map(re.escape, keys))})"\s*:\s*(?:{_NOT_SHORT_NUMBER_PATTERN}|{suffix_pattern})'
        )
    pattern = "|".join(
        [*patterns, *(rf"\\u(?i:{ord(char):04x})" for char in sorted(key_chars))]
    )

    # Arrow's automaton-based regex engine matches in a single pass. JVM regexes would be as slow as parsing.
    def matches_pattern(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, pattern)

    return arrow_udf(matches_pattern, "boolean")(text.cast("binary"))
