"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the `documents` schema. Each result is checkpointed as Parquet in the shared directory
and read back, so an executor failure only reruns tasks of the current stage. A checkpoint is
deleted as soon as the next one is written.

The first stage drops null and empty texts, and the second removes duplicate rows. Other nulls and
extra columns pass through, and empty input produces empty output. When run in isolation, a stage
handles these rows the same way as its underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.decontamination import drop_contaminated
from feedmart.llm.frames import distill
from feedmart.llm.mixing import sample_copy_counts, explode_copies, word_count
from feedmart.llm.near_duplicates import drop_near_duplicates
from feedmart.llm.personal_data import redact_personal_data
from feedmart.llm.queries import mix_targets, read_table
from feedmart.llm.repetition import drop_repetitive


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive."""
    return drop_repetitive(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and recompute `n_chars`."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source mix, numbering each document's copies in `copy`."""
    sized_docs = docs.select(
        "doc_id", "source", word_count().alias("size"), F.struct("*").alias("document")
    )
    sampled_docs = explode_copies(sample_copy_counts(sized_docs, mix_targets))
    return sampled_docs.select(
        F.col("document").withField("copy", F.col("copy")).alias("document")
    ).select("document.*")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training mix."""

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return distill(spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir))

    return run_stages(len(STAGES))
