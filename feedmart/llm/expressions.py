"""Column expressions for arrays within a row, mainly arrays of spans with a `start` and an `end`."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAGE_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using `combine`.

    Each pass doubles the stride. Appending to an array instead would copy it once per element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return let(values, scan)


def find_pattern_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of `start`, `end` (code points) and `value`."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            add,
        )
        return F.zip_with(
            matches,
            F.when(F.size(matches) > 0, ends).otherwise(F.array()),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def trim_overlapping_spans(spans: Column) -> Column:
    """Sort the spans, trim any overlap with earlier spans and drop those left empty."""

    def trim(sorted_spans: Column) -> Column:
        running_max_ends = running(
            F.transform(sorted_spans, lambda span: span["end"]), F.greatest
        )
        return let(
            running_max_ends,
            lambda max_ends: F.transform(
                sorted_spans,
                lambda span, i: span.withField(
                    "start", F.greatest(span["start"], F.get(max_ends, i - 1))
                ),
            ),
        )

    return F.filter(
        let(F.sort_array(spans), trim), lambda span: span["start"] < span["end"]
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of the union of the spans."""
    return total(
        F.transform(
            trim_overlapping_spans(spans), lambda span: span["end"] - span["start"]
        )
    ).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span, a struct of `start`, `end` and `kind`, with a `[KIND]` placeholder.

    Seeking to a character offset in UTF-8 takes a linear scan, so the text is first split into short pages.
    """

    def replace_spans(pages: Column, trimmed: Column) -> Column:
        def get_span_end(i: Column) -> Column:
            return F.coalesce(F.get(trimmed, i)["end"], F.lit(0))

        def render_gap_and_placeholder(span: Column, i: Column) -> Column:
            gap = _paged_substring(pages, get_span_end(i - 1), span["start"])
            return F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))

        suffix = _paged_substring(
            pages, get_span_end(F.size(trimmed) - 1), F.size(pages) * _PAGE_CHARS
        )
        return F.concat(
            F.array_join(F.transform(trimmed, render_gap_and_placeholder), ""), suffix
        )

    text_pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    redacted = let(
        text_pages,
        lambda pages: let(
            trim_overlapping_spans(spans), lambda trimmed: replace_spans(pages, trimmed)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    page_indices = F.sequence(
        *((offset / _PAGE_CHARS).cast("int") for offset in (start, end))
    )
    joined_pages = F.array_join(
        F.transform(page_indices, lambda i: F.get(pages, i)), ""
    )
    return F.substring(joined_pages, start % _PAGE_CHARS + 1, end - start)
