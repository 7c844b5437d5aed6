"""Allow or block pages based on explicit rules and host reputation.

Reputation is an empirical Bayes estimate of a host's bad page rate. Host rates vary around their
registered domain, domains around their public suffix and suffixes around the whole crawl, each
following a beta distribution whose concentration is estimated from the labels. A host with few
labelled pages is therefore shrunk towards related hosts, while one with many is rated mostly on its
own labels.

This module uses only built-in Spark expressions; no Python runs on the executors.
"""

import math
import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.salting import broadcast_or_salted_join
from skyledger.session import Materializer, materialize, scratch_tables

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Any other host's suffix is its last label.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.za",
    "blogspot.com",
    "github.io",
)

# Maps each level of the hierarchy to its parent level.
_PARENT_LEVELS = {"host": "domain", "domain": "suffix", "suffix": "crawl"}
_CONCENTRATION_RANGE = (1.0, 1000.0)
_DEFAULT_CONCENTRATION = 10.0
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching paths starting with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = (F.col("host") == self.host) | F.col("host").endswith(
            f".{self.host}"
        )
        return host_matches & F.col("path").startswith(self.path)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add `host` (A-Z lowercased) and `path` from `url`; both empty if it is null or lacks ://."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": path})


def compute_host_reputation(
    page_labels: DataFrame,
    confidence: float = 0.8,
    multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute the posterior mean `bad_rate` and `bad_rate_floor` per `host` from (`url`, `bad`).

    The floor is a lower bound that holds with probability at least `confidence`, by Cantelli's
    inequality. A null `bad` means unlabelled; a host with no labels is rated from related hosts
    alone. Each labelled row counts as one page, and with no labels at all the prior is uniform.
    URLs without a host are grouped under the empty host.
    """
    host_counts = (
        with_host_and_path(page_labels.select("url", "bad"))
        .groupBy("host")
        .agg(F.count("bad").alias("pages"), F.count_if("bad").alias("bad"))
    )
    with scratch_tables(page_labels.sparkSession) as store:
        posterior = _compute_posterior(
            _with_domain_hierarchy(host_counts, multi_label_suffixes), "host", store
        )
        concentration = F.col("alpha") + F.col("beta")
        mean = F.col("alpha") / concentration
        stddev = F.sqrt(mean * (1 - mean) / (concentration + 1))
        lower_bound = F.greatest(
            mean - stddev * math.sqrt(confidence / (1 - confidence)), F.lit(0.0)
        )
        reputation = posterior.select(
            "host", mean.alias("bad_rate"), lower_bound.alias("bad_rate_floor")
        )
        return materialize(reputation)


def filter_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.4,
) -> DataFrame:
    """Add `host`, `path`, the `compute_host_reputation` columns, the matching `rule` and `verdict`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page
    is blocked when its host's `bad_rate_floor` exceeds `max_bad_rate`. Unrated hosts are allowed.
    """
    parsed = with_host_and_path(pages).drop("bad_rate", "bad_rate_floor")
    parsed = parsed.select("host", "url", F.struct("*").alias("page"))
    joined = broadcast_or_salted_join(parsed, reputation, ["host"], "url")
    joined = joined.select("page.*", "bad_rate", "bad_rate_floor")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
    )

    def select_first_match(values: Sequence[str], default: Column) -> Column:
        cases = reversed(list(zip(sorted_rules, values)))
        return reduce(
            lambda acc, c: F.when(c[0].fits(), c[1]).otherwise(acc), cases, default
        )

    reputation_verdict = F.when(
        F.col("bad_rate_floor") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return joined.withColumns(
        {
            "rule": select_first_match(
                [str(rule) for rule in sorted_rules], F.lit(None).cast("string")
            ),
            "verdict": select_first_match(
                [rule.verdict for rule in sorted_rules], reputation_verdict
            ),
        }
    )


def _with_domain_hierarchy(
    hosts: DataFrame, multi_label_suffixes: Collection[str]
) -> DataFrame:
    """Add the registered `domain`, public `suffix` and `crawl`. An IP address is its own domain."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    num_suffix_labels = F.lit(1)
    for size in sorted({suffix.count(".") + 1 for suffix in multi_label_suffixes}):
        is_listed = F.substring_index(hostname, ".", -size).isin(
            list(multi_label_suffixes)
        )
        num_suffix_labels = F.when(is_listed, size).otherwise(num_suffix_labels)
    is_ip_address = hostname.rlike(r"^([\d.]+|\[.*\])$")

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    return hosts.withColumns(
        {
            "domain": F.when(is_ip_address, hostname).otherwise(
                get_last_labels(num_suffix_labels + 1)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(
                get_last_labels(num_suffix_labels)
            ),
            "crawl": F.lit(""),
        }
    )


def _compute_posterior(counts: DataFrame, level: str, store: Materializer) -> DataFrame:
    """Compute the Beta(`alpha`, `beta`) posterior of each node at `level` from `pages` and `bad`.

    Counts are aggregated up the hierarchy and posteriors are propagated back down. A node
    contributes only its effective sample size to its parent, so one huge host cannot dominate its
    domain. That contribution is subtracted from the node's own prior to avoid double counting.
    """
    pages, bad = F.col("pages"), F.col("bad")
    if level not in _PARENT_LEVELS:
        return counts.select(
            level, (1 + bad).alias("alpha"), (1 + pages - bad).alias("beta")
        )
    counts = store(counts)
    parent = _PARENT_LEVELS[level]
    concentration = _estimate_concentration(counts, parent)
    weight = (concentration + 1) / (concentration + pages)
    parent_counts = counts.groupBy(*counts.drop(level, "pages", "bad").columns).agg(
        F.sum(weight * pages).alias("pages"), F.sum(weight * bad).alias("bad")
    )
    joined = broadcast_or_salted_join(
        counts, store(_compute_posterior(parent_counts, parent, store)), [parent], level
    )
    leave_one_out_total = F.col("alpha") + F.col("beta") - weight * pages
    prior_mean = (F.col("alpha") - weight * bad) / leave_one_out_total
    # The beta prior combines the parent's own uncertainty with the variance among its children.
    prior_strength = (
        leave_one_out_total * concentration / (leave_one_out_total + concentration + 1)
    )
    alpha = prior_strength * prior_mean + bad
    beta = prior_strength * (1 - prior_mean) + pages - bad
    return joined.select(level, alpha.alias("alpha"), beta.alias("beta"))


def _estimate_concentration(counts: DataFrame, parent: str) -> float:
    """Estimate the concentration of child rates around their parent's, by the method of moments.

    In a beta-binomial model, the concentration is the variance of page labels within a node divided
    by the variance of true rates between siblings. Nodes are weighted equally, regardless of size.
    """
    rate = F.col("bad") / F.col("pages")
    sampling_variance = rate * (1 - rate) / (F.col("pages") - 1)
    degrees_of_freedom = F.count("*") - 1
    variance_components = (
        counts.where("pages >= 2")
        .groupBy(parent)
        .agg(
            (degrees_of_freedom * F.avg(sampling_variance * F.col("pages"))).alias(
                "within"
            ),
            (degrees_of_freedom * (F.var_samp(rate) - F.avg(sampling_variance))).alias(
                "between"
            ),
        )
    )
    within, between = variance_components.agg(F.sum("within"), F.sum("between")).first()
    if between is None:
        return _DEFAULT_CONCENTRATION
    low, high = _CONCENTRATION_RANGE
    return min(max(within / between, low), high) if between > 0 else high
