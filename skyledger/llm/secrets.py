"""Detect secrets in text using regexes for known formats and a compression-based score for unknown ones.

A candidate is a long token that closely follows a sensitive keyword. Zstandard, primed with a dictionary of
identifiers, compresses the surrounding text with and without the candidate. An identifier made of known parts, or used
elsewhere in the code, adds few bytes. A random key adds roughly its own length and is reported as ``novel``.

Each such token extends the keyword window, so every key in a list is scored. Private key bodies and JSON Web Tokens
are reported in full if any segment is novel, because other segments may be short or repetitive.
"""

from __future__ import annotations

import re
import statistics
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, desc, explode, length

from skyledger.llm.tasks import map_texts
from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Known secret formats: kind -> (regex whose last group captures the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
NOVEL_KIND = "novel"
PLACEHOLDER = "[REDACTED]"

# Words that commonly appear in identifiers near credentials.
COMMON_IDENTIFIERS = tuple(
    """access account application authentication authorization base bearer builder cache callback certificate client
    config connection context create credentials current database decode default digest encode encryption endpoint
    environment error expiration factory file from generate handler hash header identity index invalid length load
    manager name options parameter password path private production provider public read refresh request response
    secret server service session settings signature storage store string token update user validate value variable
    version with write""".split()
)

_SENSITIVE_KEYWORD_PATTERN = r"(?i)passw|passphrase|pwd|secret|token|key|credential|bearer|authoriz|auth[^o]|signature|session"
_SENSITIVE_KEYWORD_WINDOW = 40
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_PRIVATE_KEY = r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----\s*+((?:\s*+(?!-----)\S)++)(?=\s*+-----END)"
_JWT = rf"(?=eyJ){_TOKEN.pattern}(?:\.\.?[A-Za-z0-9+/_-]+={{0,2}})+"
# Exactly one group participates in each match, and it captures one potential secret.
_CANDIDATE_VALUE = re.compile(f"{_PRIVATE_KEY}|({_JWT}|{_TOKEN.pattern})")
# Excludes plain words and numbers from the candidates.
_MIXED_CHARACTERS = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]")
_IDENTIFIER_PART = re.compile(r"[A-Z]?[a-z]{4,24}|[A-Z]{4,24}")
# Compressed sizes vary by a few bytes, so each candidate is scored with several context window sizes.
_CONTEXT_SIZE = 400
_CONTEXT_WINDOWS = (25, 50, 100, 200, _CONTEXT_SIZE)
# Zstandard stores very short inputs uncompressed. This prefix makes even the shortest context worth compressing.
_COMPRESSION_PREFIX = "_".join(COMMON_IDENTIFIERS[:8])
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


class SecretScanner:
    """Detects known secret formats and candidates that add at least ``min_novelty`` compressed bytes per character."""

    def __init__(self, identifiers: Sequence[str] = (), min_novelty: float = 0.75):
        words = [*identifiers, *COMMON_IDENTIFIERS]
        case_variants = [
            "_".join(words).upper(),
            "".join(map(str.capitalize, words)),
            "_".join(words),
        ]
        zstd_dict = zstandard.ZstdCompressionDict(
            " ".join(case_variants).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(level=19)
        self._compressor = zstandard.ZstdCompressor(
            level=19, dict_data=zstd_dict, write_content_size=False
        )
        self._min_novelty = min_novelty

    def novelty(self, before: str, candidate: str, after: str) -> float:
        """Return the compressed bytes per character that ``candidate`` adds to its context."""
        contexts = [
            f"{_COMPRESSION_PREFIX} {after[:window]} {before[-window:]}"
            for window in _CONTEXT_WINDOWS
        ]
        added_bytes = [
            self._size(context + candidate) - self._size(context)
            for context in contexts
        ]
        return statistics.median(added_bytes) / len(candidate)

    def spans(self, text: str, values_only: bool = False) -> list[Span]:
        """Return ``(kind, start, end)`` per finding, sorted by start, then ``PATTERNS`` order with ``NOVEL_KIND`` last.

        A regex finding spans its full match. With ``values_only``, an assignment's span covers only its value.
        """
        pattern_spans = [
            (kind, *match.span(match.lastindex if values_only else 0))
            for kind, (pattern, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[match.lastindex]) >= min_length
        ]
        return sorted(
            [*pattern_spans, *self._novel_spans(text)], key=lambda span: span[1]
        )

    def all_spans(self, texts: pa.Array) -> pa.Array:
        """Return the list of findings for each text."""
        spans_by_row = {
            row: self.spans(text) for row, text in _prefilter_texts(texts).items()
        }
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_ARROW_TYPE
        )

    def redact(self, texts: pa.Array) -> pa.Array:
        """Replace each contiguous range of findings with a placeholder. Return null for texts without findings."""
        results = [None] * len(texts)
        for row, text in _prefilter_texts(texts).items():
            segments, cursor = [], 0
            for _, start, end in self.spans(text, values_only=True):
                if start > cursor or not segments:
                    segments.append(text[cursor:start])
                cursor = max(cursor, end)
            results[row] = (
                PLACEHOLDER.join([*segments, text[cursor:]]) if segments else None
            )
        return pa.array(results, pa.string())

    def _size(self, text: str) -> int:
        return len(self._compressor.compress(text.encode()))

    def _novel_spans(self, text: str) -> Iterator[Span]:
        candidates = list(_candidates(text))
        # Mask all candidates in the context. Otherwise a repeated key would compress well and go undetected.
        segments, cursor = [], 0
        for start, end in candidates:
            segments += [text[cursor:start], " " * (end - start)]
            cursor = end
        masked = "".join([*segments, text[cursor:]])

        def is_novel(token: re.Match) -> bool:
            start, end = token.span()
            before = masked[max(start - _CONTEXT_SIZE, 0) : start]
            after = masked[end : end + _CONTEXT_SIZE]
            return (
                bool(_MIXED_CHARACTERS.search(token[0]))
                and self.novelty(before, token[0], after) >= self._min_novelty
            )

        for start, end in candidates:
            if any(map(is_novel, _TOKEN.finditer(text, start, end))):
                yield NOVEL_KIND, start, end


def find_secret_spans(text: Column | str, identifiers: Sequence[str] = ()) -> Column:
    """Return all findings in a text, each with ``kind``, ``start`` and exclusive ``end`` in code points.

    Assignment spans include the name. Findings of different kinds may overlap. Null or empty texts have no findings.
    """
    return map_texts(text, lambda: SecretScanner(identifiers).all_spans, _SPANS_TYPE)


def redact_secrets(docs: DataFrame, identifiers: Sequence[str] = ()) -> DataFrame:
    """Replace each secret in ``text`` with a placeholder and update ``n_chars`` if that column exists.

    All rows and columns are kept. Rows without findings, including those with null text, are unchanged.
    """
    redacted = map_texts("text", lambda: SecretScanner(identifiers).redact, "string")
    updates = {"text": redacted, "n_chars": length(redacted)}
    return docs.withColumns(
        {
            name: coalesce(expr, name)
            for name, expr in updates.items()
            if name in docs.columns
        }
    )


def find_frequent_identifiers(docs: DataFrame, count: int = 2_000) -> list[str]:
    """Return the top identifier parts by frequency across documents that may contain secrets, least frequent first.

    Parts contain only letters, so a frequently copied key does not end up in the compression dictionary.
    """

    def extract_parts(texts: pa.Array) -> pa.Array:
        candidate_texts = _prefilter_texts(texts)
        parts_per_text = (
            _IDENTIFIER_PART.findall(candidate_texts.get(row, ""))
            for row in range(len(texts))
        )
        return pa.array(
            [list({part.lower() for part in parts}) for parts in parts_per_text],
            pa.list_(pa.string()),
        )

    counts = (
        docs.select(explode(map_texts("text", lambda: extract_parts, "array<string>")))
        .groupBy("col")
        .count()
    )
    return [
        part
        for part, _ in reversed(
            counts.filter("count > 1").orderBy(desc("count"), "col").take(count)
        )
    ]


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of mixed-character values that closely follow a sensitive keyword, directly or via other values."""
    keyword_regex = re.compile(_SENSITIVE_KEYWORD_PATTERN, re.ASCII)
    window_end = -1
    for match in _CANDIDATE_VALUE.finditer(text):
        start, end = match.span(match.lastindex)
        if start <= window_end or keyword_regex.search(
            text, max(match.start() - _SENSITIVE_KEYWORD_WINDOW, 0), start
        ):
            window_end = end + _SENSITIVE_KEYWORD_WINDOW
            if _MIXED_CHARACTERS.search(text, start, end):
                yield start, end


def _prefilter_texts(texts: pa.Array) -> dict[int, str]:
    """Return the texts that may contain secrets, keyed by row index. A single regex pass rules out the rest."""
    combined_pattern = "|".join(
        f"(?:{pattern})"
        for pattern in [
            _SENSITIVE_KEYWORD_PATTERN,
            *(pattern for pattern, _ in PATTERNS.values()),
        ]
    )
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, combined_pattern).to_numpy(zero_copy_only=False)
    )
    return dict(zip(rows.tolist(), texts.take(rows).to_pylist(), strict=True))
