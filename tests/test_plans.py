"""Physical plan properties required to scale to large, skewed tables."""

import re

import pytest
from skyledger.operators.merge import get_latest_per_key
from skyledger.schemas import OBSERVATION_KEY
from skyledger.sources.inputs import Inputs
from skyledger.sources.provider import LoadWindow, TableSource
from skyledger.warehouse import models, transform
from skyledger.warehouse.readings import places
from tests.support import hour


@pytest.fixture
def plan(capsys):
    def get_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def tables(spark, sample_inputs):
    return Inputs(spark, sample_inputs)


@pytest.mark.parametrize("payload", ["t_2m", "t_2m_unit"])
def test_keys_are_partially_deduplicated_before_shuffle(plan, tables, payload):
    versions_df = tables["weather_raw"].select(
        *OBSERVATION_KEY, "load_timestamp", payload
    )
    _, map_side_plan = plan(
        get_latest_per_key(versions_df, OBSERVATION_KEY, "load_timestamp")
    ).split("Exchange")
    assert re.search(
        "HashAggregate.*partial_max_by|WindowGroupLimit.*Partial", map_side_plan
    )


def test_facts_are_a_projection_of_history(plan, tables):
    facts_df = models.build_facts(models.history_rows(tables["weather_raw"]))
    assert not re.search("Exchange|Join", plan(facts_df))


def test_fetch_pushes_down_window_and_code_filters(plan, tables):
    source = TableSource(tables["provider_values"])
    window = LoadWindow(hour(0), hour(5))
    batch_df = source.batch(places(tables["location_parameters"]), ["t_2m:C"], window)
    pushed_filters = re.search("PushedFilters.*", plan(batch_df, "formatted"))[0]
    for condition in (
        "GreaterThanOrEqual(validdate",
        "LessThanOrEqual(validdate",
        "t_2m:C",
    ):
        assert condition in pushed_filters


def test_replace_facts_reads_staging_once_without_joins(plan, spark, tables, warehouse):
    staging_df = tables["weather_raw"]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    facts_df = transform.replace_facts(
        warehouse, staging_df.mapInArrow(count_rows, staging_df.schema)
    )
    assert facts_df.count() == warehouse.facts.read().count()
    assert rows_read.value == staging_df.count()
    assert not re.search("Exchange|Join", plan(facts_df))
