"""End-to-end pipeline tests on a corpus with one synthetic case per stage."""

from collections import Counter
from pathlib import Path

import pytest

from corpus_pipeline import STAGES, run
from feedmart.llm.frames import store
from feedmart.operators.frames import create_local_df
from tests.llm import corpora
from tests.llm.corpora import make_unique_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = make_unique_text(99, 12)
TEXTS = [
    (1, make_unique_text(1, 60)),
    (1, make_unique_text(1, 60)),
    (2, None),
    (3, ""),
    (4, "again and " * 40),
    (5, make_unique_text(1, 61)),
    (6, f"{make_unique_text(6, 40)} {BENCHMARK_ITEM}"),
    (7, f"{make_unique_text(7, 40)} ann@example.org"),
    (8, make_unique_text(8, 200_000)),
    (None, make_unique_text(9, 60)),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_local_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    input_df = corpora.with_clashing_columns(
        create_local_df(spark, [(*row, None, None, None) for row in TEXTS], SCHEMA)
    )
    results, stage_df = {}, input_df
    for name, stage in STAGES:
        stage_df = store(stage(spark, stage_df, folder))
        assert stage_df.dtypes[: len(input_df.columns)] == input_df.dtypes
        assert stage_df.columns[len(input_df.columns) :] == (
            ["copy"] if name == "source_mix" else []
        )
        corpora.assert_other_columns_preserved(stage_df)
        results[name] = stage_df.collect()

    ids_by_stage = {
        name: sorted(row.doc_id or 0 for row in rows) for name, rows in results.items()
    }
    assert ids_by_stage["quality_rules"] == [0, 1, 1, 5, 6, 7, 8]
    assert ids_by_stage["near_duplicates"] == [0, 1, 6, 7, 8]
    assert (
        ids_by_stage["decontamination"] == ids_by_stage["personal_data"] == [0, 1, 7, 8]
    )
    assert sorted(Counter(ids_by_stage["source_mix"]).values()) == [1, 1, 2, 2]

    expected = dict(TEXTS) | {7: f"{make_unique_text(7, 40)} [EMAIL]"}
    assert all(
        (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        for row in results["source_mix"]
    )


def test_run_leaves_only_final_output_in_checkpoint_dir(spark, folder):
    rows = [
        (doc_id, make_unique_text(doc_id, 30), "en", "web", None) for doc_id in range(4)
    ]
    create_local_df(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("feedmart-*/*"))
    assert run(spark, folder).count() == 6
    assert len(set(checkpoint_dir.glob("feedmart-*/*")) - existing_paths) == 1


def test_empty_input_returns_no_rows(spark, folder):
    create_local_df(spark, [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert run(spark, folder).collect() == []
