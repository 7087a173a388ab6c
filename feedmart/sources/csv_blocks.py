"""Parallel, block-based splitting of multiline CSV files into records.

In multiline mode, Spark's CSV reader assigns each file to a single task, because a block alone does
not show whether it starts inside a quoted field. This module summarises each block for both initial
quote states, then resolves the actual state in a pass over the file's few block summaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.csv_text import leaves_quote_open
from feedmart.sources.scratch import materialize

MAX_RECORD_BYTES = 256 * 2**20

_BLOCK_KEY = ["file", "block"]
_QUOTE_STATES = ("plain", "quoted")


def normalize_path(uri: Column) -> Column:
    """Normalize `file:///a` to `file:/a`, since Spark uses both forms."""
    return F.regexp_replace(uri, ":/+", ":/")


def split_csv_records(text_df: DataFrame, files: DataFrame) -> DataFrame:
    """Assemble the non-empty CSV records of an LF-delimited text scan, with their `position` in the file.

    `files.path` holds each file's `normalize_path` value. Its other columns identify the file in the result.
    A block with invalid UTF-8 adds a row with no record and its first invalid line number in `bad_line`.

    Two stray quotes far apart merge all lines between them into one record. If its continuation blocks
    (those in which no other record starts) total over `MAX_RECORD_BYTES`, it is too large for a task. It
    is then truncated at a line inside its quotes, so that validation rejects the file as malformed.
    """
    file_keys = [column for column in files.columns if column != "path"]
    # Two scans may split a file into different blocks, so materialize the lines before using them twice.
    lines = materialize(_number_lines(text_df))
    blocks = materialize(
        _compute_block_offsets(lines).join(
            files, normalize_path(F.col("file")) == F.col("path")
        )
    )
    numbered_lines = lines.join(blocks, _BLOCK_KEY).withColumns(
        {
            "continues": _select_by_quote_state("block_quoted", "starts_if"),
            "position": F.col("records_before")
            + _select_by_quote_state("block_quoted", "records_if"),
        }
    )
    is_fragment = F.col("continues") | F.col("ends_if_plain")
    single_line_records = numbered_lines.filter(~is_fragment).select(
        *file_keys, "position", F.col("line").alias("record")
    )
    # An unclosed quote extends its record to the end of the file. The first line is enough to reject it.
    is_unclosed, is_oversized = (
        F.col("position").eqNullSafe(F.col(f"{kind}_position"))
        for kind in ("unclosed", "overlong")
    )
    is_malformed_continuation = F.col("continues") & (is_unclosed | is_oversized)
    fragments = F.sort_array(F.collect_list(F.struct("block", "line_order", "line")))
    multiline_records = (
        numbered_lines.filter(is_fragment & ~is_malformed_continuation)
        .groupBy(*file_keys, "position")
        .agg(F.array_join(fragments["line"], "\n").alias("record"))
    )
    records = single_line_records.unionByName(multiline_records).withColumn(
        "record", F.regexp_replace("record", r"\r\z", "")
    )
    encoding_errors = blocks.filter(F.isnotnull("bad_line")).select(
        *file_keys, "bad_line"
    )
    return records.filter(F.col("record") != "").unionByName(
        encoding_errors, allowMissingColumns=True
    )


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Compute each line's starting quote state and in-block record number, for both initial block states."""
    lines = text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_order"),
        F.col("value").alias("line"),
        *(
            leaves_quote_open(F.col("value"), state == "quoted").alias(
                f"ends_if_{state}"
            )
            for state in _QUOTE_STATES
        ),
    )
    running_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("line_order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lines = lines.withColumn(
        "bad_in_block",
        F.when(~F.is_valid_utf8("line"), F.count("*").over(running_window)),
    )
    return _propagate_quote_state(lines, _BLOCK_KEY, "line_order").withColumns(
        {
            f"records_if_{state}": F.count_if(~F.col(f"starts_if_{state}")).over(
                running_window
            )
            for state in _QUOTE_STATES
        }
    )


def _propagate_quote_state(
    segments: DataFrame, partition_by: list[str], order_by: str
) -> DataFrame:
    """Compute whether each text segment starts inside quotes, for both initial states of its partition.

    `ends_if_plain` and `ends_if_quoted` indicate whether a segment ends inside quotes, given its own start
    state. If they are equal, it resets the state regardless of earlier segments; otherwise it keeps or flips it.
    """
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    resets_state = F.col("ends_if_plain") == F.col("ends_if_quoted")
    starts_quoted = (F.col("flips") - F.zeroifnull("flips_when_settled")) % 2 == 1
    return (
        segments.withColumn("flips", F.count_if("ends_if_plain").over(preceding_window))
        .withColumn(
            "flips_when_settled",
            F.max(F.when(resets_state, F.col("flips"))).over(preceding_window),
        )
        .withColumns(
            {
                "starts_if_plain": starts_quoted,
                "starts_if_quoted": starts_quoted != F.isnull("flips_when_settled"),
            }
        )
        .drop("flips", "flips_when_settled")
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and record offset, and locate unclosed or oversized records."""
    summaries = lines.groupBy(*_BLOCK_KEY).agg(
        *(
            F.max_by(
                _select_by_quote_state(f"starts_if_{state}", "ends_if"), "line_order"
            ).alias(f"ends_if_{state}")
            for state in _QUOTE_STATES
        ),
        *(
            F.max(f"records_if_{state}").alias(f"records_if_{state}")
            for state in _QUOTE_STATES
        ),
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.min("bad_in_block").alias("bad_in_block"),
    )
    # A file always starts outside quotes.
    blocks = _propagate_quote_state(summaries, ["file"], "block").withColumnRenamed(
        "starts_if_plain", "block_quoted"
    )
    file_window = Window.partitionBy("file")
    record_count = _select_by_quote_state("block_quoted", "records_if")
    ends_quoted = F.max_by(
        _select_by_quote_state("block_quoted", "ends_if"), "block"
    ).over(file_window)
    # All continuation blocks of a record share the same `records_before` offset.
    blocks = blocks.withColumn(
        "records_before",
        F.sum(record_count).over(file_window.orderBy("block")) - record_count,
    )
    continuation_bytes = F.sum(F.when(record_count == 0, F.col("bytes"))).over(
        Window.partitionBy("file", "records_before")
    )
    return blocks.select(
        *_BLOCK_KEY,
        "block_quoted",
        "records_before",
        F.when(continuation_bytes > MAX_RECORD_BYTES, F.col("records_before")).alias(
            "overlong_position"
        ),
        F.when(ends_quoted, F.sum(record_count).over(file_window)).alias(
            "unclosed_position"
        ),
        (
            F.sum("lines").over(file_window.orderBy("block"))
            - F.col("lines")
            + F.col("bad_in_block")
        ).alias("bad_line"),
    )


def _select_by_quote_state(state_column: str, prefix: str) -> Column:
    """Select `<prefix>_quoted` where `state_column` is true, otherwise `<prefix>_plain`."""
    return F.when(F.col(state_column), F.col(f"{prefix}_quoted")).otherwise(
        F.col(f"{prefix}_plain")
    )
