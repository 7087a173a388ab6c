"""Tests for materializing intermediate tables in the checkpoint directory."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from feedmart.llm.frames import distill, store
from feedmart.sources.folders import Location


def test_distill_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def compute():
        intermediate_df = store(spark.range(10))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id < 3")

    result_df = distill(spark, compute)
    assert result_df.count() == 3
    assert all(
        file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
        for file in result_df.inputFiles()
    )
    assert intermediate_files and not any(
        Location(spark, file).exists() for file in intermediate_files
    )


def test_concurrent_store_calls_preserve_session_config(spark):
    with ThreadPoolExecutor(4) as pool:
        stored_dfs = list(
            pool.map(
                store, (spark.range(10**power).repartition(2) for power in range(6))
            )
        )
    assert [df.count() for df in stored_dfs] == [10**power for power in range(6)]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
