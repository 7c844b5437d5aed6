"""Compare generic operators with brute-force results, using low limits to trigger every fallback."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.operators import merge
from skyledger.operators.components import connected_components
from skyledger.operators.percentiles import (
    build_percentile_aggregates,
    with_cumulative_counts,
)
from skyledger.operators.running import (
    with_exclusive_running_max,
    with_exclusive_running_sum,
)
from skyledger.operators.salting import salted_join
from skyledger.operators.smoothing import with_exponential_average
from skyledger.operators.spells import merge_intervals
from tests.support import (
    to_pandas_utc,
    collect_as_set,
    find_connected_components,
    from_pandas,
    hour,
)


@pytest.fixture
def chance():
    return np.random.default_rng(11)


def generate_random_points(rng, count, stddev_degrees):
    """Generate points clustered around the antimeridian, the North Pole and a mid-latitude site."""
    centres = np.repeat([[5.0, 180.0], [90.0, 0.0], [48.0, 11.0]], count // 3, axis=0)
    lat, lon = (centres + rng.normal(0, stddev_degrees, centres.shape)).T
    lon = np.where(centres[:, 0] == 90, rng.uniform(-180, 180, len(lon)), lon)
    return pd.DataFrame({"lat": 90 - np.abs(90 - lat), "lon": (lon + 180) % 360 - 180})


@pytest.mark.parametrize(
    "values", [[1.0, None, None, 3.0, 4.0], ["a", None, None, "c", "d"]]
)
def test_get_latest_per_key_handles_null_values_and_keys(spark, values):
    versions_pdf = pd.DataFrame(
        {"key": ["k"] * 3 + [None] * 2, "at": [1, 2, 2, 9, 8], "v": values}
    )
    latest_df = merge.get_latest_per_key(
        from_pandas(spark, versions_pdf), ["key"], "at"
    )
    assert collect_as_set(latest_df) == {("k", 2, None), (None, 9, values[3])}


def test_upsert_replaces_whole_rows_and_deletes_nothing(spark):
    target_df = from_pandas(
        spark, pd.DataFrame({"key": ["a", "b", None], "v": [1.0, 2.0, 3.0]})
    )
    delta_df = from_pandas(
        spark, pd.DataFrame({"v": [None, 5.0, 6.0], "key": ["b", None, "c"]})
    )
    merged_df = merge.upsert(target_df, delta_df, ["key"])
    assert collect_as_set(merged_df) == {
        ("a", 1.0),
        ("b", None),
        (None, 5.0),
        ("c", 6.0),
    }


def test_salted_join_matches_left_join(spark):
    keys = ["hot"] * 9000 + ["rare", "unknown", None]
    skewed_df = from_pandas(spark, pd.DataFrame({"key": keys, "id": range(len(keys))}))
    values = {"hot": 1, "rare": 2, "unused": 3}
    lookup_df = from_pandas(
        spark, pd.DataFrame(values.items(), columns=["key", "value"])
    )
    actual = salted_join(skewed_df, lookup_df, ["key"], "id").orderBy("id").collect()
    assert actual == [(key, n, values.get(key)) for n, key in enumerate(keys)]


def test_running_aggregates_carry_across_blocks(spark, chance):
    pdf = pd.DataFrame({"at": range(200), "value": chance.integers(-50, 50, 200)})
    pdf = pdf.assign(group=chance.choice(["a", "b", None], 200), block=pdf["at"] // 17)
    summed_df = with_exclusive_running_sum(
        from_pandas(spark, pdf), "sum", "value", ["at"], ["group"]
    )
    actual = to_pandas_utc(
        with_exclusive_running_max(
            summed_df, "max", "value", ["at"], ["group"]
        ).orderBy("at")
    )
    groups = pdf.group.fillna("")
    assert (
        actual["sum"].tolist()
        == (pdf.value.groupby(groups).cumsum() - pdf.value).tolist()
    )
    np.testing.assert_equal(
        actual["max"].to_numpy(),
        pdf.value.groupby(groups).cummax().groupby(groups).shift(),
    )


def test_percentiles_are_exact_with_skewed_groups_and_values(spark, chance):
    values = {
        "large": [7] * 900 + list(chance.integers(0, 700, 2000)),
        "small": [3, 4],
        None: [1],
    }
    pdf = pd.DataFrame(
        [(g, v) for g in values for v in values[g]], columns=["group", "value"]
    )
    histogram_df = from_pandas(
        spark, pdf.value_counts(dropna=False).reset_index(name="frequency")
    )
    percentiles = {"p01": 1, "p50": 50, "p99": 99, "p100": 100}
    cumulative_df = with_cumulative_counts(histogram_df, ["group"])
    assert collect_as_set(
        cumulative_df.groupBy("group").agg(*build_percentile_aggregates(percentiles))
    ) == {
        (
            group,
            *np.percentile(
                group_values, list(percentiles.values()), method="inverted_cdf"
            ),
        )
        for group, group_values in values.items()
    }


def test_merge_intervals_handles_exact_max_gap_and_nested_intervals(spark):
    intervals = [
        (0, 0),
        (2, 2),
        (4.01, 4.01),
        (10, 30),
        (12, 13),
        (20, 21),
        (32, 32),
        (40, 40),
    ]
    df = pd.DataFrame([("x", hour(start), hour(end), 1) for start, end in intervals])
    df = from_pandas(spark, df.set_axis(["group", "start", "end", "parts"], axis=1))
    merged_df = merge_intervals(
        df, ["group"], timedelta(hours=2), F.sum("parts").alias("parts")
    )
    expected = [(0, 2, 2), (4.01, 4.01, 1), (10, 32, 4), (40, 40, 1)]
    assert collect_as_set(merged_df) == {
        ("x", hour(start), hour(end), parts) for start, end, parts in expected
    }


def test_exponential_average_matches_recurrence_across_blocks(spark, chance):
    hours = np.cumsum(
        chance.choice([0.25, 1, 1, 3, 2000], 600, p=[0.3, 0.3, 0.3, 0.09, 0.01])
    )
    values = chance.normal(10, 8, len(hours))
    expected = [values[0]]
    for decay, value in zip(0.5 ** np.diff(hours), values[1:]):
        expected.append(decay * expected[-1] + (1 - decay) * value)
    df = from_pandas(
        spark, pd.DataFrame({"id": 1, "at": list(map(hour, hours)), "v": values})
    )
    smoothed_df = with_exponential_average(
        df, "average", "v", ["id"], "at", timedelta(hours=1)
    )
    np.testing.assert_allclose(
        to_pandas_utc(smoothed_df).sort_values("at").average, expected, atol=1e-9
    )


def test_connected_components_handles_graph_split_across_tasks(spark, chance):
    chain_edges = [(n, n + 1) for n in range(1500)]
    star_edges = [(2000, n) for n in range(2001, 3000)]
    random_edges = chance.integers(3000, 4000, (600, 2))
    edges = chance.permutation(4000)[
        np.concatenate([chain_edges, star_edges, random_edges])
    ]
    edges_df = from_pandas(spark, pd.DataFrame(edges, columns=["a", "b"]))
    actual = to_pandas_utc(
        connected_components(edges_df, edges_per_task=200)
    ).sort_values("node")
    assert actual.node.tolist() == np.unique(edges).tolist()
    min_nodes = actual.groupby("component").node.transform("min")
    assert (
        min_nodes.tolist()
        == find_connected_components(4000, edges)[actual.node].tolist()
    )
