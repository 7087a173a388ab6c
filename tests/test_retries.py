"""Results must not change when tasks fail after emitting partial output, as on executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.models.layers import MARTS
from feedmart.operators.bootstrap import bootstrap_mean
from feedmart.operators.running import sum_before, with_running_aggregates
from feedmart.plans.build import build_marts
from feedmart.sources.raw import RawFolder
from feedmart.sources.scratch import materialize
from tests.builders import collect_sorted_rows
from tests.comparison import assert_matches_statement


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits one batch."""

    def yield_with_injected_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this failure is made up for the test")

    return df.mapInArrow(yield_with_injected_failure, df.schema)


@pytest.fixture
def unsteady_raw(spark, awkward_folder):
    return {
        name: fail_first_attempt(df)
        for name, df in RawFolder(spark, awkward_folder).items()
    }


def test_task_retries_do_not_change_marts(warehouse, unsteady_raw, awkward_folder):
    with warehouse.transaction() as transaction:
        build_marts(transaction, unsteady_raw)
    for mart in MARTS:
        assert_matches_statement(warehouse.read(mart.name), awkward_folder, mart.name)


def test_task_retries_do_not_change_bootstrap_or_running_aggregates(
    spark, many_partitions, monkeypatch
):
    df = spark.range(200, numPartitions=2).withColumn("team", F.lit("hot"))

    def compute_bounds() -> list[tuple]:
        return collect_sorted_rows(
            bootstrap_mean(df, ["team"], "id", ["id"], min_size=30, chunk_rows=60)
        )

    baseline_bounds = compute_bounds()
    for operator in ("bootstrap", "running"):
        monkeypatch.setattr(
            f"feedmart.operators.{operator}.materialize",
            lambda step_df: materialize(fail_first_attempt(step_df)),
        )
    assert compute_bounds() == baseline_bounds
    totals_df = with_running_aggregates(df, ["team"], ["id"], total=sum_before("id"))
    assert collect_sorted_rows(totals_df, "id", "total") == [
        (n, sum(range(n))) for n in range(200)
    ]
