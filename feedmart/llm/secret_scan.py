"""Secret detection by pattern matching and randomness testing, using only DataFrame operations.

Three regexes match assignments, access keys and long hexadecimal strings. In addition, every long
token that mixes character classes goes through the tests in `randomness` and is flagged as a secret
unless they detect structure in it.

A corpus has millions of such tokens, so the Benjamini-Hochberg procedure corrects for multiple
testing: among the tokens classified as structured, the expected fraction that is actually random is
at most `false_discovery_rate`. Test power grows with token length, so each stratum (encoding and
length bucket) gets its own cutoff. The first pass over all texts builds a fixed-size histogram of
the p-values; the second applies the cutoffs. No text is shuffled.
"""

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.expressions import let, find_pattern_spans, redact, running
from feedmart.llm.frames import sanitize_text, unique_column_name
from feedmart.llm.randomness import (
    run_randomness_tests,
    fisher_combination,
    infer_encoding,
)

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
FALSE_DISCOVERY_RATE = 0.01

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"
TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

# The histogram has 20 log-scale bins per decade, down to 1e-20. P-values are rounded up.
_LOG_P_BIN_WIDTH = log(10) / 20
_MAX_BIN = 400


def find_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add `spans` to every row of `documents`: structs of `start`, `end` (code points, half-open) and `kind`.

    Spans are ordered by start, then by `KINDS`. Spans of the `BASE_KINDS` are full matches of their
    patterns, leftmost and non-overlapping within a kind. A `random` span is added unless a base
    span contains it.

    Null or empty text has no spans, and long text is not truncated. Only `text` is read. Duplicate
    rows get identical results, and tokens are deduplicated before the cutoffs are computed.
    Empty input yields empty output.
    """
    return _with_spans(documents, "spans", false_discovery_rate)


def redact_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Replace each span detected by `find_secrets` with `[KIND]`. Null text stays null."""
    spans_col = unique_column_name(documents, "spans")
    redacted = F.when(
        F.col("text").isNotNull(), redact(sanitize_text(), F.col(spans_col))
    )
    return (
        _with_spans(documents, spans_col, false_discovery_rate)
        .withColumn("text", redacted)
        .drop(spans_col)
    )


def compute_structure_cutoffs(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> dict[str, int]:
    """Return, for each stratum, the lowest histogram bin at which tokens are classified as structured.

    There are at most 8 encodings times 62 length buckets. Strata with no significant bin are omitted.
    """
    tokens = documents.select(
        F.explode(F.regexp_extract_all(sanitize_text(), F.lit(TOKEN_PATTERN), 0)).alias(
            "token"
        )
    )
    scores = (
        tokens.select(
            F.xxhash64("token"), F.inline(F.array(_score_token(F.col("token"))))
        )
        .dropna()
        .distinct()
    )
    histogram = scores.groupBy("stratum", "step").count()

    window = Window.partitionBy("stratum")
    rank_fraction = F.sum("count").over(window.orderBy(F.desc("step"))) / F.sum(
        "count"
    ).over(window)
    is_significant = (
        F.exp(-F.col("step") * _LOG_P_BIN_WIDTH) <= false_discovery_rate * rank_fraction
    )
    significant_bins = histogram.withColumn("significant", is_significant).filter(
        "significant"
    )
    return dict(significant_bins.groupBy("stratum").agg(F.min("step")).collect())


def _score_token(token: Column) -> Column:
    """Return a token's `stratum` and the histogram bin (`step`) of its p-value, or null if no encoding matches."""

    def compute_score(encoding: Column) -> Column:
        stratum = F.concat_ws(
            "/", encoding["name"], F.floor(2 * F.log2(F.length(token)))
        )
        bin_index = F.least(
            F.floor(
                -fisher_combination(run_randomness_tests(token, encoding["classes"]))
                / _LOG_P_BIN_WIDTH
            ),
            F.lit(_MAX_BIN),
        )
        return F.when(
            encoding.isNotNull(),
            F.struct(stratum.alias("stratum"), bin_index.alias("step")),
        )

    return let(infer_encoding(token), compute_score)


def _with_spans(
    documents: DataFrame, output_col: str, false_discovery_rate: float
) -> DataFrame:
    cutoffs = compute_structure_cutoffs(documents, false_discovery_rate)
    cutoff_map = F.create_map(
        *(F.lit(part) for entry in cutoffs.items() for part in entry)
    ).cast("map<string,long>")

    def is_random(match: Column) -> Column:
        def is_below_cutoff(score: Column) -> Column:
            return score["step"] < F.coalesce(
                F.try_element_at(cutoff_map, score["stratum"]), F.lit(_MAX_BIN + 1)
            )

        return let(_score_token(match["value"]), is_below_cutoff)

    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def find_all_spans(text: Column) -> Column:
        return F.concat(
            _to_ranked_spans(
                F.filter(find_pattern_spans(text, ASSIGNMENT_PATTERN), is_long_enough),
                "assign",
            ),
            _to_ranked_spans(find_pattern_spans(text, ACCESS_KEY_PATTERN), "access"),
            _to_ranked_spans(find_pattern_spans(text, HEX_STRING_PATTERN), "hex"),
            _to_ranked_spans(
                F.filter(find_pattern_spans(text, TOKEN_PATTERN), is_random), "random"
            ),
        )

    return documents.withColumn(
        output_col,
        let(F.sort_array(let(sanitize_text(), find_all_spans)), _drop_redundant_spans),
    )


def _to_ranked_spans(matches: Column, kind: str) -> Column:
    rank = F.lit(KINDS.index(kind)).alias("rank")
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"], rank, match["end"], F.lit(kind).alias("kind")
        ),
    )


def _drop_redundant_spans(ordered: Column) -> Column:
    """Drop `random` spans that are contained in an earlier span."""

    def filter_spans(running_max_end: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                span["kind"].isin(*BASE_KINDS)
                | (i == 0)
                | (span["end"] > F.get(running_max_end, i - 1))
            )

        return F.transform(
            F.filter(ordered, should_keep), lambda span: span.dropFields("rank")
        )

    return let(running(ordered["end"], F.greatest), filter_spans)
