"""Allow or block pages by URL, using explicit rules and falling back to host reputation."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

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

from starcast.llm.reputation import MULTI_LABEL_SUFFIXES, host_reputation
from starcast.llm.rows import unwrap_rows, wrap_rows
from starcast.operators.joins import lookup_join
from starcast.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``lower_bound`` to each page.

    The longest matching rule applies, with ties broken by rule order. If none matches, a page is
    blocked when its host's bad-page rate exceeds ``max_bad_rate`` with the given confidence.
    ``outcomes`` holds the ``url`` and ``bad`` of labelled pages, which need not be in ``pages``.
    Each of its rows counts once, and rows with a null in either column are not counted.

    A URL that is null or has no ``://`` gets an empty host and path and no reputation, and is
    allowed. Duplicate pages are preserved, and output columns replace any with the same name.
    """
    host = extract_host(col("url")).alias("host")
    host_outcomes = outcomes.select(host, "bad").union(
        pages.select(host, lit(None).cast("boolean"))
    )
    reputation = materialize(
        host_reputation(host_outcomes, confidence, multi_label_suffixes)
    )
    with_reputation = lookup_join(
        wrap_rows(pages, host, extract_path(col("url")).alias("path")),
        reputation,
        "host",
    )
    with_rule = with_reputation.withColumn(
        "rule", _match_longest_rule(col("host"), col("path"), rules)
    )
    reputation_verdict = when(col("lower_bound") > max_bad_rate, BLOCK).otherwise(ALLOW)
    return unwrap_rows(
        with_rule,
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", reputation_verdict),
        bad_rate=col("bad_rate"),
        lower_bound=col("lower_bound"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
