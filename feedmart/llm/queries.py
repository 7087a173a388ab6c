"""Queries that run each corpus operator on the full tables in a data folder and return a per-row summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import personal_data, secret_scan
from feedmart.llm.decontamination import measure_contamination
from feedmart.llm.main_text import (
    extract_main_text,
    layout_examples,
    train_block_classifier,
)
from feedmart.llm.mixing import (
    assign_weights_round_robin,
    sample_copy_counts,
    compute_source_targets,
    word_count,
)
from feedmart.llm.near_duplicates import cluster_near_duplicates
from feedmart.llm.phrase_index import build_index
from feedmart.llm.repetition import evaluate_repetition
from feedmart.llm.substrings import remove_repeated_passages
from feedmart.llm.toxicity import fit_toxicity, score_toxicity
from feedmart.llm.url_filter import ALLOW, BLOCK, evaluate_urls, create_rule_table

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
LABEL_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mix_targets(sources: DataFrame) -> DataFrame:
    """Compute the target word count for each source, given its size."""
    return compute_source_targets(
        assign_weights_round_robin(sources, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% `held_out` split."""
    documents = read_table(spark, folder, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS == 0
    model = fit_toxicity(
        documents, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("hits").cast("long").alias("n_hits"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, folder, "documents")).drop(
        "is_first"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""
    with_spans = personal_data.find_personal_data(
        read_table(spark, folder, "documents")
    )
    return _build_span_report(with_spans, personal_data.BASE_KINDS)


def url_filter_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed, based on the rules matching its URL or its aliases."""
    evaluated = evaluate_urls(
        read_table(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    doc_sizes = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return sample_copy_counts(doc_sizes, mix_targets).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def repetition_filter_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether it passes the quality filter."""
    return evaluate_repetition(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_covered_words",
        "longest_repeat",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a digest of the matched item IDs."""
    index = build_index(read_table(spark, folder, "documents"))
    return measure_contamination(index, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        read_table(spark, folder, "pages"),
        train_block_classifier(layout_examples(spark)),
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed by passage deduplication and a digest of the remaining words."""
    # The pattern skips single spaces, which avoids nearly all replacements.
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest for the three base kinds."""
    return _build_span_report(
        secret_scan.find_secrets(read_table(spark, folder, "documents")),
        secret_scan.BASE_KINDS,
    )


def _build_span_report(with_spans: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return with_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
