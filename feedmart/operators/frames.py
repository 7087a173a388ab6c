"""Helpers for creating, combining and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `fill_missing`, missing columns are filled with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the planner knows its size and no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def explode_non_null(
    df: DataFrame, struct_cols: Iterable[Column], *keep_cols: Column | str
) -> DataFrame:
    """Return one row per non-null struct in `struct_cols`, so that many checks can share one scan."""
    exploded = df.select("*", F.explode(F.array(*struct_cols)).alias("_found"))
    return exploded.where(F.col("_found").isNotNull()).select(*keep_cols, "_found.*")
