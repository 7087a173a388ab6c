"""Full rebuild of the staging tables and marts from the raw tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.concurrency import map_concurrently, run_concurrently
from feedmart.functions.sentiment import is_negative
from feedmart.models import layers, marts, staging
from feedmart.models.layers import StoredModels
from feedmart.operators.frames import create_local_df, union_all
from feedmart.quality.unreadable import require_readable
from feedmart.sources.raw import write_raw_tables
from feedmart.sources.tables import PLATFORMS, SOURCES, RawTables
from feedmart.sources.warehouse import Snapshot, Table, Transaction, Warehouse

MartListener = Callable[[str], None]


def build_content_mart(transaction: Transaction, raw: RawTables) -> DataFrame:
    """Rebuild the three content staging tables and the content mart."""

    def build_staging_table(model: tuple[Table, Callable]) -> None:
        table, get_versions = model
        transaction.replace(table, staging.newest_content(get_versions(raw)))

    map_concurrently(transaction.spark, build_staging_table, layers.STAGED_CONTENT)
    unified_content = StoredModels(transaction).unified_content
    return transaction.replace(
        layers.CONTENT_PERFORMANCE, marts.content_performance(unified_content)
    )


def build_comment_mart(transaction: Transaction, raw: RawTables) -> DataFrame:
    """Rebuild the comment mart."""
    return transaction.replace(
        layers.COMMENT_SENTIMENT, staging.newest_comments(staging.comment_versions(raw))
    )


def build_sentiment_counts(transaction: Transaction) -> DataFrame:
    """Rebuild the per-content sentiment counts from the stored comment mart."""
    comments = transaction.read(layers.COMMENT_SENTIMENT.name)
    return transaction.replace(
        layers.SENTIMENT_COUNTS, marts.sentiment_counts(comments)
    )


def build_marts(
    transaction: Transaction,
    raw: RawTables,
    strict: bool = False,
    on_stored: MartListener = lambda mart: None,
) -> None:
    """Rebuild all three marts, casting and deduplicating each raw table once.

    With `strict`, an unparseable count, number or timestamp fails the build instead of becoming null.
    `on_stored` is called with each mart's name after its files are written, before the commit.
    """
    for source in SOURCES:
        source.require_columns(raw[source.name])
    if strict:
        require_readable(raw)

    def run_content_branch() -> DataFrame:
        content = build_content_mart(transaction, raw)
        on_stored(layers.CONTENT_PERFORMANCE.name)
        return content

    def run_comment_branch() -> DataFrame:
        build_comment_mart(transaction, raw)
        on_stored(layers.COMMENT_SENTIMENT.name)
        return build_sentiment_counts(transaction)

    content, sentiment_counts = run_concurrently(
        transaction.spark, run_content_branch, run_comment_branch
    )
    transaction.replace(
        layers.CONTENT_WITH_SENTIMENT,
        marts.content_with_sentiment(content, sentiment_counts),
    )
    if all(
        s.name in transaction and raw[s.name].sameSemantics(transaction.read(s.name))
        for s in SOURCES
    ):
        layers.record_exact_build(transaction)
    on_stored(layers.CONTENT_WITH_SENTIMENT.name)


def load_and_build(warehouse: Warehouse, raw: RawTables) -> Snapshot:
    """Write the raw tables and build the marts from them in a single transaction."""
    with warehouse.transaction() as transaction:
        build_marts(transaction, write_raw_tables(transaction, raw))
    return warehouse.snapshot()


def row_counts(snapshot: Snapshot) -> dict[str, int]:
    """Return the row counts of the five raw tables and the three marts."""
    names = [table.name for table in (*SOURCES, *layers.MARTS)]
    return dict(
        zip(
            names,
            map_concurrently(
                snapshot.spark, lambda name: snapshot.read(name).count(), names
            ),
        )
    )


def control_values() -> dict[str, Column]:
    """Return the expression that is summed for each mart's control total."""
    return {
        layers.CONTENT_PERFORMANCE.name: F.col("engagement_total"),
        layers.COMMENT_SENTIMENT.name: is_negative().cast("long"),
        layers.CONTENT_WITH_SENTIMENT.name: F.col("negative_comments"),
    }


def control_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count, distinct content count and control total per mart and platform, for reconciliation."""
    control_exprs = control_values()
    totals = (
        union_all(
            snapshot.read(mart).select(
                F.lit(mart).alias("mart"),
                "platform",
                "content_id",
                value.alias("value"),
            )
            for mart, value in control_exprs.items()
        )
        .groupBy("mart", "platform")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("content_id").alias("contents"),
            F.sum("value").alias("control_total"),
        )
    )
    expected_keys = [
        (mart, platform) for mart in control_exprs for platform in PLATFORMS
    ]
    expected_keys_df = create_local_df(
        snapshot.spark, expected_keys, "mart string, platform string"
    )
    return expected_keys_df.join(totals, ["mart", "platform"], "left").fillna(0)
