"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.frames import create_local_df

# Names that the operators use for output or temporary columns.
CLASHING_NAMES = (
    "key id node digest copies n_words kept score hits spans shared crowded removed_spans kept_text host path rule "
    "verdict target weight blocks _key0 _row0 _left0 _right0 _facts0 _FINDINGS0 _spans0 _blocks0 _salt _rank _range"
).split()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with `num_partitions` partitions."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CLASHING_NAMES, "odd.name"]}
    )


def assert_other_columns_preserved(
    result: DataFrame, output_columns: Iterable[str] = ()
) -> None:
    """Assert that column names are unique and `with_clashing_columns` values are intact, except `output_columns`."""
    assert len(result.columns) == len(set(result.columns))
    row = result.first()
    assert {
        row[name]
        for name in [*CLASHING_NAMES, "odd.name"]
        if name not in output_columns
    } == {"mine"}


def collect_sorted_by_id(result: DataFrame) -> list:
    return sorted(result.collect(), key=lambda row: row[0])


def random_words(
    rng: random.Random, num_words: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def make_unique_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no passage with text generated from another seed."""
    return " ".join(random_words(random.Random(seed), num_words))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def uses_python_udf(result: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Arrow|Pandas",
            result._jdf.queryExecution().executedPlan().toString(),
        )
    )
