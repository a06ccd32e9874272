"""Estimate each host's bad-page rate with hierarchical empirical Bayes.

A host's rate has a beta prior centered on its registered domain's rate, a domain's on its suffix's,
and a suffix's on the whole crawl's. The prior strength at each level is fitted to the
overdispersion among siblings by the method of moments. Hosts with few labelled pages are shrunk
towards the prior, while hosts with many stay close to their observed rate.

Counts are aggregated bottom-up, with each child's effective sample size limited by its level's
prior strength so that one large host cannot dominate a domain. Priors are then propagated top-down,
excluding each child's own contribution (leave-one-out).
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    regexp_replace,
    sqrt,
    substring_index,
    when,
)

from starcast.operators.joins import lookup_join
from starcast.scratch import materialize

# Common two-label public suffixes. For all other hostnames, the last label is the suffix.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)

# Prior strength in pages: the fallback for insufficient data, and the bounds on fitted values.
DEFAULT_PRIOR_STRENGTH = 10.0
PRIOR_STRENGTH_BOUNDS = (1.0, 1000.0)

_LEVELS = ("host", "domain", "suffix", "crawl")


def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute each host's posterior ``bad_rate`` and ``lower_bound`` from ``(host, bad)`` rows.

    The rate exceeds the bound with the given confidence. A null ``bad`` marks an unlabelled page:
    its host is scored, but the page is not counted. Rows with the empty host ``""`` are ignored.
    If no page is labelled, every host gets a rate of 0.5 and a bound near 0.
    """
    hosts = (
        outcomes.filter("host != ''")
        .groupBy("host")
        .agg(count("bad").alias("pages"), count_if("bad").alias("bad"))
    )
    hosts = hosts.withColumns(
        _extract_domain_and_suffix(col("host"), multi_label_suffixes)
    )
    posterior = _compute_posterior(materialize(hosts), _LEVELS)
    alpha = col("alpha")
    beta = col("total") - col("alpha")
    return posterior.select(
        "host",
        col("pages").alias("labelled_pages"),
        (alpha / col("total")).alias("bad_rate"),
        beta_lower_bound(alpha, beta, confidence).alias("lower_bound"),
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return a one-sided lower bound for a beta variable, using Paulson's approximation.

    With very little data the bound is conservative, by about 0.01 for an ``alpha`` of 1. The
    approximation fails for very small ``beta``, so it is clamped, which can only lower the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(max(1.0, z * z / 4)))
    # Wilson-Hilferty: the cube root of a gamma variable divided by its shape is nearly normal.
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    denominator = mean_b**2 - z * z * var_b
    root = (
        mean_a * mean_b - z * sqrt(mean_a**2 * var_b + var_a * denominator)
    ) / denominator
    return 1 - beta / (beta + alpha * greatest(root, lit(0.0)) ** 3)


def _extract_domain_and_suffix(
    host: Column, multi_label_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract a host's domain and suffix. An IP address is its own domain, with suffix ``""``."""
    hostname = regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^([\d.]+|\[.*\])$")
    last_labels = [substring_index(hostname, ".", -n_labels) for n_labels in (1, 2, 3)]
    is_multi_label = last_labels[1].isin(*multi_label_suffixes)
    return {
        "domain": when(is_ip_address, hostname)
        .when(is_multi_label, last_labels[2])
        .otherwise(last_labels[1]),
        "suffix": when(is_ip_address, "")
        .when(is_multi_label, last_labels[1])
        .otherwise(last_labels[0]),
        "crawl": lit(0),
    }


def _compute_posterior(nodes: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the posterior ``alpha`` and ``total`` (alpha + beta) to the nodes of ``levels[0]``."""
    if len(levels) == 1:
        return nodes.withColumns({"alpha": col("bad") + 1, "total": col("pages") + 2})
    parent_col = levels[1]
    strength = _fit_prior_strength(nodes, parent_col)
    discount = (strength + 1) / (strength + col("pages"))
    effective_bad = col("bad") * discount
    effective_pages = col("pages") * discount
    parent_counts = nodes.groupBy(*levels[1:]).agg(
        F.sum(effective_pages).alias("pages"), F.sum(effective_bad).alias("bad")
    )
    parents = _compute_posterior(materialize(parent_counts), levels[1:]).select(
        *levels[1:], "alpha", "total"
    )
    prior_mean = (col("alpha") - effective_bad) / (col("total") - effective_pages)
    return lookup_join(nodes, materialize(parents), levels[1:]).withColumns(
        {"alpha": strength * prior_mean + col("bad"), "total": strength + col("pages")}
    )


def _fit_prior_strength(nodes: DataFrame, parent_col: str) -> float:
    """Fit the prior strength (alpha + beta) to sibling variance by the method of moments."""
    sibling_stats = (
        nodes.filter("pages > 0")
        .groupBy(parent_col)
        .agg(
            expr("count(*) - 1 AS freedom"),
            expr("sum(bad) / sum(pages) AS rate"),
            expr("sum(pow(bad, 2) / pages) - pow(sum(bad), 2) / sum(pages) AS spread"),
            expr("sum(pages) - sum(pow(pages, 2)) / sum(pages) AS size"),
        )
    )
    # The spread is expected to be rate * (1 - rate) * (freedom + correlation * (size - freedom)).
    overdispersion, scale = (
        sibling_stats.filter("freedom > 0")
        .selectExpr(
            "coalesce(sum(spread - rate * (1 - rate) * freedom), 0)",
            "coalesce(sum(rate * (1 - rate) * (size - freedom)), 0)",
        )
        .first()
    )
    if scale < 1:
        return DEFAULT_PRIOR_STRENGTH
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    return (
        min(max(scale / overdispersion - 1, min_strength), max_strength)
        if overdispersion > 0
        else max_strength
    )
