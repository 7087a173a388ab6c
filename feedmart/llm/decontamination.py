"""Detect and drop documents that contain passages from benchmark items.

Each n-gram of an item is run as a phrase query against the positional index of the corpus. Items and
documents are matched only through joins, so neither table has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.expressions import covered_length
from feedmart.llm.frames import (
    NULL_ID_SENTINEL,
    broadcast_if_small,
    distill,
    document_key,
    store,
    sanitize_text,
    unique_column_name,
)
from feedmart.llm.phrase_index import (
    build_index,
    get_indexed_documents,
    search_phrases,
    tokenize,
)

WINDOW_WORDS = 10
SLOP = 2


def build_benchmark_ngrams(
    benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's n-grams of `window_words` words, as phrases labelled with its `item_id`.

    A shorter item yields one n-gram, and an item without words yields none. A null id becomes an empty label.
    """
    items_df = benchmark_df.select(
        sanitize_text("item_id").alias("label"),
        tokenize(sanitize_text()).alias("words"),
    )
    words = F.col("words")
    ngram_size = F.least(F.size("words"), F.lit(window_words))
    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - ngram_size),
        lambda start: F.transform(
            F.sequence(start, start + ngram_size - 1), lambda i: words[i]
        ),
    )
    return items_df.filter(F.size(words) > 0).select(
        "label", F.explode(ngrams).alias("terms")
    )


def measure_contamination(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Return benchmark overlap metrics for each corpus row indexed by `build_index`.

    - `doc_id` and `n_words`.
    - `n_hit`: the number of words covered by exact n-gram matches; `contaminated` if there are any.
    - `item_ids`: the items with an exact match, as sorted strings.
    - `n_near`: the number of additional words in proximity matches, which allow up to `slop` inserted words.

    Null or empty texts have no words and are not contaminated, and long texts are not truncated.
    Duplicate rows get identical results, while different texts with the same or a null id are scored
    separately. Duplicate items count once. Other columns are ignored. An empty benchmark flags no
    documents, and an empty corpus returns no rows.
    """
    span = F.struct("start", "end")

    def when_exact(value: Column) -> Column:
        return F.when(F.col("exact"), value)

    match_stats_df = (
        search_phrases(
            index_df, build_benchmark_ngrams(benchmark_df, window_words), slop
        )
        .groupBy("key")
        .agg(
            covered_length(F.collect_set(when_exact(span))).alias("n_hit"),
            covered_length(F.collect_set(span)).alias("n_matched"),
            F.sort_array(F.collect_set(when_exact(F.col("label")))).alias("item_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        get_indexed_documents(index_df)
        .join(store(match_stats_df), "key", "left")
        .select(
            F.nullif("key.id", F.lit(NULL_ID_SENTINEL)).alias("doc_id"),
            "n_words",
            n_hit.alias("n_hit"),
            (n_hit > 0).alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            (F.coalesce("n_matched", F.lit(0)) - n_hit).alias("n_near"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `documents` that contain no benchmark n-gram, unchanged."""
    key_col = unique_column_name(documents, "key")

    def find_contaminated_keys() -> DataFrame:
        matches_df = search_phrases(
            build_index(documents), build_benchmark_ngrams(benchmark_df, window_words)
        )
        return matches_df.select(F.col("key").alias(key_col)).distinct()

    contaminated_keys_df = broadcast_if_small(
        distill(documents.sparkSession, find_contaminated_keys)
    )
    return (
        documents.withColumn(key_col, document_key())
        .join(contaminated_keys_df, key_col, "anti")
        .drop(key_col)
    )
