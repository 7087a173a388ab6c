"""Running NumPy and Python code in tasks, on pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from feedmart.llm.ragged import run_offsets

CHUNK_BYTES = 2 << 20


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most `limit`. A larger item stands alone."""
    totals = np.concatenate(([0], np.cumsum(sizes)))
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(totals, totals[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of whole texts, so that working memory follows `limit` or the longest text."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), limit)


def text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut by the size of their `text` column."""
    for batch in batches:
        for part in text_slices(batch["text"], limit):
            yield batch[part]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Batches sorted by numeric `keys`, recut so that none ends inside a group. Groups must be bounded."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*held, batch])
        last_group = run_offsets(*(rows[key].to_numpy() for key in keys))[-2]
        if last_group:
            yield rows[:last_group]
        held = [rows[last_group:]]
    yield from held


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """`mapInArrow` with an Arrow schema."""
    return rows.mapInArrow(compute, from_arrow_schema(schema))


def make_text_batch_udf(
    compute: Callable[..., pa.Array], result: pa.DataType
) -> Callable[..., Column]:
    """A column function that hands `compute` chunks of texts, and of any further columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        parts = [
            compute(*(column[part] for column in columns))
            for part in text_slices(columns[0])
        ]
        return pa.chunked_array(
            [part.cast(result) for part in parts], result
        ).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(result))


def make_text_udf(
    compute: Callable[[str], object], result: pa.DataType
) -> Callable[[Column], Column]:
    """`over_texts` for a function of one text."""
    return make_text_batch_udf(
        lambda texts: pa.array(map(compute, texts.to_pylist()), result), result
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """A struct array with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The lists `values[bounds[i]:bounds[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
