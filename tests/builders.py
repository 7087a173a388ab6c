"""Builders for small raw tables and deliveries used in tests. All accounts, IDs and metrics are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feedmart.sources.tables import SOURCES, RawTables, Source


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def media(key: str | None, loaded: str = "2025-06-02", **values: str | None) -> dict:
    defaults = {
        "username": "ana",
        "timestamp": "2025-06-01 12:00:00 UTC",
        "media_product_type": "FEED",
    }
    return {
        "id": key,
        "loaded_at": utc(loaded),
        "comments_count": "0",
        **defaults,
        **values,
    }


def insights(
    key: str | None,
    total: int | None,
    reach: int | None,
    loaded: str = "2025-06-02",
    **values: str,
) -> dict:
    counts = {
        name: None if n is None else str(n)
        for name, n in (("total_interactions", total), ("reach", reach))
    }
    return {"id": key, "loaded_at": utc(loaded), **counts, **values}


def post(
    key: str | None,
    likes: int,
    reach: int,
    loaded: str = "2025-06-02",
    **values: str | None,
) -> dict:
    defaults = {
        "business_username": "ana",
        "create_time": "1748779200",
        "likes": str(likes),
        "reach": str(reach),
    }
    zero_counts = dict.fromkeys(
        ("comments", "shares", "favorites", "profile_views", "new_followers"), "0"
    )
    return {
        "item_id": key,
        "loaded_at": utc(loaded),
        **defaults,
        **zero_counts,
        **values,
    }


def make_comment(
    key: str | None,
    content_id: str | None,
    label: str | None = "positivo",
    at: str | None = "2025-06-01 13:00:00",
    loaded: str = "2025-06-02",
    **values: object,
) -> dict:
    fields = {
        "comment_id": key,
        "post_id": content_id,
        "predicted_sentiment": label,
        "comment_timestamp": at,
    }
    return {**fields, "confidence_sentiment": "0.9", "loaded_at": utc(loaded), **values}


def make_arrow_table(source: Source, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table for a source. `row_id` defaults to the row's position; other missing columns are null."""
    rows_with_ids = [
        {"row_id": row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, to_arrow_schema(source.schema))


def make_raw_tables(spark: SparkSession, **rows: Iterable[dict]) -> RawTables:
    """Build all five raw tables from rows passed by table name. Omitted tables are empty."""
    return {
        s.name: spark.createDataFrame(
            make_arrow_table(s, rows.get(s.name, ())), s.schema
        )
        for s in SOURCES
    }


def write_raw_folder(folder: Path, **rows: Iterable[dict]) -> str:
    """Write all five raw tables to a data folder from rows passed by table name. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for source in SOURCES:
        pq.write_table(
            make_arrow_table(source, rows.get(source.name, ())),
            folder / f"{source.name}.parquet",
        )
    return str(folder)


def make_exports_table(files: Iterable[tuple[int, str, str]]) -> pa.Table:
    schema = pa.schema(
        {"delivery_id": pa.int64(), "file_name": pa.string(), "body": pa.string()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, file)) for file in files], schema
    )


def write_deliveries(
    folder: Path, deliveries: Mapping[object, Mapping[str, str]]
) -> str:
    """Write each delivery's files to its own subfolder."""
    for delivery_id, files in deliveries.items():
        (folder / str(delivery_id)).mkdir(parents=True, exist_ok=True)
        for name, body in files.items():
            (folder / str(delivery_id) / name).write_bytes(body.encode())
    return str(folder)


def make_valid_delivery(tag: str = "a", **overrides: str) -> dict[str, str]:
    """Build five CSV files that pass validation. `overrides` replaces file contents by table name."""
    comments = "post_id,comment_id,comment_timestamp,predicted_sentiment\n{0}{1},c{0}{1},2025-06-01 13:00:00 UTC,{2}\n"
    files = {
        "instagram_media": f"id,username,timestamp,media_product_type\ni{tag},ana,2025-06-01 12:00:00 UTC,FEED\n",
        "instagram_media_insights": f"id,reach,views,total_interactions\ni{tag},160,300,23\n",
        "tiktok_posts": f"item_id,create_time,business_username,reach\nt{tag},1748865600,ana,50\n",
        "instagram_comments": comments.format("i", tag, "positivo"),
        "tiktok_comments": comments.format("t", tag, "negativo"),
    }
    return {f"{table}.csv": body for table, body in (files | overrides).items()}


def collect_sorted_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC and nulls last."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    values = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(values, key=lambda row: [(value is None, value) for value in row])
