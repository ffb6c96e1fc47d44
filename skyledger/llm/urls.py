"""URL filtering: allow or block pages by explicit rules first, then by a term blocklist."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from skyledger.llm.tasks import TextFunction, map_texts, sanitize_text
from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Terms that on their own indicate pornography, gambling, drug spam or pirated software.
STRICT_TERMS = (
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)
# Soft terms are common on such sites and link farms but also have benign uses. Weak terms are supporting signals.
SOFT_TERMS = """adult bet bets betting crack erotic escort gambling jackpot lottery nude payday pills poker replica
    roulette sex slots spam torrent""".split()
WEAK_TERMS = "ads bonus cash cheap click dating free girls hot loans pharmacy prize track webcam win".split()

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HITS_ARROW_TYPE = pa.struct(
    {"strict_hits": pa.int32(), "soft_terms": pa.int32(), "soft_weight": pa.float64()}
)


class Rule(NamedTuple):
    """Matches URLs on ``host`` (given in lowercase) or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks a URL with any ``strict`` term, or whose distinct ``soft`` terms meet the count and weight thresholds."""

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5

    def counter(self) -> TextFunction:
        """Return a function that counts term matches in percent-decoded URLs, ignoring case.

        A term only matches when it has no adjacent letter, so ``sex`` does not match ``essex``.
        """
        strict = {term.lower() for term in self.strict}
        soft = {term.lower(): self.soft[term] for term in self.soft}
        automaton = ahocorasick.Automaton()
        for term in {*strict, *soft}:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def count_terms(url: str) -> tuple[int, int, float]:
            text = f" {unquote(url).lower()} "
            hits = automaton.iter(text) if len(automaton) else ()
            term_counts = Counter(
                term
                for end, term in hits
                if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
            )
            weights = [soft[term] for term in term_counts if term in soft]
            return (
                sum(term_counts[term] for term in strict.intersection(term_counts)),
                len(weights),
                sum(weights),
            )

        return lambda urls: pa.array(
            map(count_terms, urls.to_pylist()), _HITS_ARROW_TYPE
        )


DEFAULT_TERM_BLOCKLIST = TermBlocklist(
    STRICT_TERMS, dict.fromkeys(SOFT_TERMS, 1.0) | dict.fromkeys(WEAK_TERMS, 0.5)
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    blocklist: TermBlocklist = DEFAULT_TERM_BLOCKLIST,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule``, the ``verdict`` and term counts for each row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. Host and path are
    empty if the URL is null or has no ``://``. The longest matching rule takes precedence, and block rules win ties.
    If no rule matches, ``rule`` is null and the blocklist is applied to the full URL.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed_urls = pages.select(
        "page_id",
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        map_texts(
            "url",
            blocklist.counter,
            "strict_hits int, soft_terms int, soft_weight double",
        ).alias("hits"),
    ).select("page_id", "host", "path", "hits.*")

    meets_soft_thresholds = (col("soft_terms") >= blocklist.min_soft_terms) & (
        col("soft_weight") >= blocklist.min_soft_weight
    )
    term_verdict = when(
        (col("strict_hits") > 0) | meets_soft_thresholds, "block"
    ).otherwise("allow")
    return parsed_urls.withColumn("best", _best_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", term_verdict).alias("verdict"),
        *_HITS_ARROW_TYPE.names,
    )


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression for the best match. Rules are inlined in the query plan, which suits up to a few hundred."""
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, result)
    return best_match
