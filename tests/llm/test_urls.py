"""Tests for URL filtering and host reputation. All hosts and outcomes are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from starcast.llm import reputation, urls
from starcast.llm.urls import ALLOW, BLOCK, UrlRule
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, make_df

OUTCOME_SCHEMA = "url string, bad boolean"


def make_pages(spark, page_urls):
    return make_df(spark, [(url,) for url in page_urls], "url string")


def make_host_outcomes(host, bad_count, page_count):
    return [(f"http://{host}/{n}", n < bad_count) for n in range(page_count)]


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    rules = [
        UrlRule(ALLOW, "com", "/"),
        UrlRule(BLOCK, "a.com", "/en/"),
        UrlRule(ALLOW, "w.a.com", "/en/"),
    ]
    expected = [
        ("https://A.com/en/X?q=/b#c", "a.com", "/en/X", "a.com/en/", BLOCK),
        ("https://A.com/en/X?q=/b#c", "a.com", "/en/X", "a.com/en/", BLOCK),
        ("http://m.w.a.com/en/", "m.w.a.com", "/en/", "w.a.com/en/", ALLOW),
        ("http://ww.a.com/en/", "ww.a.com", "/en/", "a.com/en/", BLOCK),
        ("http://nota.com/en/", "nota.com", "/en/", "com/", ALLOW),
        ("http://a.com/EN/", "a.com", "/EN/", "com/", ALLOW),
        ("http://a.com?to=http://b.com/en/", "a.com", "", None, ALLOW),
        (
            "x://É.com:80/en/" + "p" * 100_000,
            "É.com:80",
            "/en/" + "p" * 100_000,
            None,
            ALLOW,
        ),
        ("a.com/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages = with_conflicting_columns(make_pages(spark, [row[0] for row in expected]))
    outcomes = make_df(
        spark,
        [(None, True), ("nowhere", True), ("http://a.com", None)] * 9,
        OUTCOME_SCHEMA,
    )
    classified = urls.classify_urls(pages, outcomes, rules)
    assert_rows(classified.select("url", "host", "path", "rule", "verdict"), expected)


def test_host_reputation_uses_domain_and_suffix_priors(spark, any_size):
    outcomes = make_host_outcomes("once.site0.org", 1, 1) + make_host_outcomes(
        "rotten.site1.org", 900, 1000
    )
    outcomes += make_host_outcomes("fine.farm.co.uk", 0, 60)
    for n in range(12):
        outcomes += make_host_outcomes(
            f"h{n}.farm.co.uk:8080", 19, 20
        ) + make_host_outcomes(f"shop{n}.co.uk", 1, 20)
        outcomes += make_host_outcomes(f"site{n}.junk", 20, 20) + make_host_outcomes(
            f"other{n}.junk", 19, 20
        )
        for subdomain in "abcd":
            outcomes += make_host_outcomes(f"{subdomain}.site{n}.org", 1, 20)
    expected = {
        "once.site0.org": ALLOW,
        "rotten.site1.org": BLOCK,
        "new.site1.org": ALLOW,
        "h0.farm.co.uk:8080": BLOCK,
        "fine.farm.co.uk": ALLOW,
        "new.shop0.co.uk": ALLOW,
        "site0.junk": ALLOW,
        "site1.junk": BLOCK,
        "10.0.0.1": ALLOW,
    }
    hosts = [*expected, "new.farm.co.uk", "new.junk", "new.org"]
    classified = urls.classify_urls(
        make_pages(spark, [f"http://{host}/" for host in hosts]),
        make_df(spark, outcomes, OUTCOME_SCHEMA),
        [UrlRule(ALLOW, "site0.junk", "/")],
    )
    rows_by_host = {row.host: row for row in classified.collect()}
    assert {host: rows_by_host[host].verdict for host in expected} == expected
    assert (
        min(rows_by_host[host].bad_rate for host in ("new.farm.co.uk", "new.junk"))
        > 0.7
    )
    assert (
        max(rows_by_host[host].bad_rate for host in ("new.shop0.co.uk", "new.org"))
        < 0.2
    )
    assert rows_by_host["new.site1.org"].bad_rate < 0.35


def test_fitted_prior_gives_near_optimal_mse_and_calibrated_lower_bound(spark):
    rng = np.random.default_rng(0)
    rates = rng.beta(4, 12, 1500)
    page_counts = rng.integers(1, 25, len(rates))
    bad_counts = rng.binomial(page_counts, rates)
    rows = [
        (f"{n}.a.org", page < bad_counts[n])
        for n in range(len(rates))
        for page in range(page_counts[n])
    ]
    estimates = reputation.host_reputation(
        make_df(spark, rows, "host string, bad boolean")
    ).toPandas()
    true_rates = rates[estimates.host.str.split(".").str[0].astype(int)]
    optimal_mse = np.mean(((bad_counts + 4) / (page_counts + 16) - rates) ** 2)
    assert np.mean((estimates.bad_rate - true_rates) ** 2) < 1.03 * optimal_mse
    assert np.mean(true_rates > estimates.lower_bound) == pytest.approx(0.95, abs=0.02)


def test_lower_bound_approximates_beta_quantile(spark):
    shape_params = [
        (0.01, 5.0),
        (1.0, 1.0),
        (2.0, 9.0),
        (9.0, 2.0),
        (30.0, 1.0),
        (500.0, 400.0),
    ]
    bound = reputation.beta_lower_bound(col("a"), col("b"), 0.95)
    for a, b, value in (
        make_df(spark, shape_params, "a double, b double").select("*", bound).collect()
    ):
        sample = np.random.default_rng(0).beta(a, b, 200_000)
        error = np.quantile(sample, 0.05) - value
        assert -0.005 < error < (0.005 if a >= 2 else 0.011)


def test_empty_inputs(spark):
    assert (
        urls.classify_urls(
            make_pages(spark, []), make_df(spark, [], OUTCOME_SCHEMA)
        ).collect()
        == []
    )
