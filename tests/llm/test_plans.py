"""Check the physical plans of materialized intermediate steps, which do not appear in the final result's plan."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from poolstay.llm import queries
from tests.llm.support import get_executed_plan
from tests.support import settings


@pytest.fixture
def plans_of(spark, corpus, monkeypatch):
    """Return a function that builds a query with automatic broadcast joins disabled and returns all its plans."""
    original_write = DataFrameWriter.parquet
    plans = []

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def collect_plans(query) -> str:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            final_plan = get_executed_plan(query(spark, corpus))
        assert plans
        return "\n".join([*plans, final_plan])

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return collect_plans


def test_quality_rules_run_entirely_in_jvm(plans_of):
    assert not re.findall(
        "Python|Arrow|Pandas|ExistingRDD", plans_of(queries.quality_verdicts)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.repeats_removed,
        queries.near_duplicate_documents,
        queries.near_duplicate_vectors,
        queries.packed_pieces,
    ],
)
def test_plans_avoid_cross_joins_and_single_partition_shuffles(plans_of, query):
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition", plans_of(query)
    )
