import re

import numpy as np
import pytest
from pyspark.sql.types import StructType

from skyledger.llm.jobs import URL_RULES
from skyledger.llm.url_filter import filter_urls, compute_host_reputation
from skyledger.operators import merge
from skyledger.session import create_local_df
from tests.llm.support import collect_by_id, table, with_conflicting_columns

# Synthetic hosts mapped to their (bad, good) labelled page counts.
SITES = {
    **{f"h{n}.spam.co.uk": (18, 2) for n in range(20)},
    **{
        f"h{n}.site{n % 15}.{suffix}": (1, 19)
        for n in range(150)
        for suffix in ("co.uk", "net", "org")
    },
    "new.spam.co.uk": (0, 0),
    "user@new.spam.co.uk:8080": (0, 0),
    "honest.spam.co.uk": (0, 300),
    "new.other.co.uk": (0, 0),
    "unlucky.site0.net": (1, 0),
    "hacked.site1.net": (3000, 0),
    "new.site1.net": (0, 0),
    "hacked.site1.org": (300, 0),
}


def create_url_labels_df(spark, sites):
    rows = [
        (f"https://{host}/", label)
        for host, (bad_count, good_count) in sites.items()
        for label in [True] * bad_count + [False] * good_count + [None]
    ]
    return create_local_df(spark, rows, StructType.fromDDL("url string, bad boolean"))


@pytest.fixture(scope="module")
def reputation(spark):
    return compute_host_reputation(
        with_conflicting_columns(
            create_url_labels_df(spark, SITES), "host", "pages", "domain"
        )
    )


def run_url_filter(spark, urls, reputation):
    pages_df = table(spark, "pages", list(enumerate(urls)))
    return filter_urls(
        with_conflicting_columns(pages_df, "host", "verdict", "bad_rate"),
        reputation,
        URL_RULES,
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, reputation):
    expected = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://M.Example.ORG/es/a?/en/1#": (
            "m.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/", "block"),
        "http://É.com/fr/": ("É.com", "/fr/", "com/fr/", "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://hacked.site1.org/": ("hacked.site1.org", "/", "org/", "allow"),
        "http://hacked.site1.org": ("hacked.site1.org", "", None, "block"),
        "http://a/" + "b" * 100_000: ("a", "/" + "b" * 100_000, None, "allow"),
    }
    rows = run_url_filter(spark, [*expected] * 2, reputation).collect()
    assert len(rows) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


@pytest.mark.parametrize("max_broadcast_keys", [merge.MAX_BROADCAST_KEYS, 0])
def test_domain_prior_dominates_only_for_hosts_with_few_labels(
    spark, reputation, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    verdicts_df = run_url_filter(
        spark, [f"http://{host}" for host in SITES], reputation
    )
    assert {row.host for row in verdicts_df.collect() if row.verdict == "block"} == {
        host for host in SITES if re.search(r"hacked|(h\d+|new)\.spam", host)
    }


def test_shrinkage_estimates_true_rates_better_than_raw_proportions(spark):
    rng, true_rates = np.random.default_rng(0), {}
    for domain, mean in enumerate(rng.beta(1, 3, 60)):
        for host, rate in enumerate(rng.beta(30 * mean, 30 * (1 - mean), 10)):
            true_rates[f"h{host}.d{domain}.com"] = rate
    bad_counts = {host: rng.binomial(5, rate) for host, rate in true_rates.items()}
    estimates = collect_by_id(
        compute_host_reputation(
            create_url_labels_df(spark, {h: (b, 5 - b) for h, b in bad_counts.items()})
        ),
        "host",
    )
    shrinkage_sse = sum(
        (estimates[host].bad_rate - rate) ** 2 for host, rate in true_rates.items()
    )
    assert shrinkage_sse < 0.35 * sum(
        (bad_counts[host] / 5 - rate) ** 2 for host, rate in true_rates.items()
    )
    assert (
        np.mean(
            [
                estimates[host].bad_rate_floor <= rate
                for host, rate in true_rates.items()
            ]
        )
        >= 0.8
    )


def test_no_python_runs_on_the_executors(spark, reputation, capsys):
    run_url_filter(spark, ["http://a/"], reputation).explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
