"""Tests for column expressions. The malformed values are synthetic."""

from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from feedmart.functions import dates
from feedmart.functions.engagement import engagement_total
from feedmart.functions.parsing import ColumnKind
from feedmart.functions.ratios import fraction_sort_key, rounded_ratio
from feedmart.operators.frames import create_local_df
from feedmart.period import ANALYSIS_PERIOD, Period
from tests.builders import utc

PARSEABLE_VALUES = {
    ColumnKind.TEXT: {" a ": "a", "a\t": "a\t", "null": "null"},
    ColumnKind.COUNT: {" +7 ": 7, "-3": -3, "007": 7, "9" * 15: 10**15 - 1},
    ColumnKind.NUMBER: {".5": 0.5, "15.": 15.0, "9.1e-01": 0.91, " -2 ": -2.0},
    ColumnKind.FLAG: {" TRUE ": True, "False": False},
    ColumnKind.TIME: {
        "2025-06-01": utc("2025-06-01"),
        "2025-06-01 10:00:00": utc("2025-06-01 10:00"),
        " 2025-06-01 10:00:00 UTC ": utc("2025-06-01 10:00"),
        "2025-06-01T10:00:00.000001Z": utc("2025-06-01 10:00:00.000001"),
        "2025-06-01 10:00:00-03": utc("2025-06-01 13:00"),
        "1900-01-01 00:00:00+18:00": utc("1899-12-31 06:00"),
    },
    ColumnKind.EPOCH: {
        "0": utc("1970-01-01"),
        "9999999999.999999": utc("2286-11-20 17:46:39.999999"),
    },
}
UNPARSEABLE_VALUES = {
    ColumnKind.TEXT: [],
    ColumnKind.COUNT: ["12.0", "1e3", "5\t", "5\n", "٥", "1" * 16, "+"],
    ColumnKind.NUMBER: ["NaN", "Infinity", "1e999", "0,87", "1d", ".", "0x10"],
    ColumnKind.FLAG: ["yes", "1", "t"],
    ColumnKind.TIME: [
        *("2025", "2025-02-30", "2025-00-10", "3000-01-01", "now"),
        *(
            f"2025-06-01 {time_of_day}"
            for time_of_day in ("24:00:00", "10:60:00", "23:59:60", "10:00")
        ),
        *(
            f"2025-06-01 10:00:00{zone}"
            for zone in ("+18:01", "-19", "+05:60", "+0530", " utc", " BRT")
        ),
    ],
    ColumnKind.EPOCH: ["1748779200000", "-1", "1.", "1.1234567", "1e9"],
}


def evaluate(spark, expression, rows, schema):
    return (
        create_local_df(spark, rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("kind", ColumnKind)
def test_parsers_accept_only_supported_formats(spark, settings, kind, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    cases = PARSEABLE_VALUES[kind] | dict.fromkeys(
        [*UNPARSEABLE_VALUES[kind], None, "", "  "]
    )
    parsed = evaluate(
        spark, kind.parse(F.col("raw")), [(raw,) for raw in cases], "raw string"
    )
    assert dict(zip(cases, parsed)) == cases


def test_date_parts_are_extracted_in_utc(spark):
    timestamps = [
        utc("2025-03-02"),
        utc("2025-03-01 23:59:59.999999"),
        utc("1969-12-31 23:59:59.5"),
    ]
    date_parts = F.struct(
        dates.utc_date("at"),
        dates.utc_month("at"),
        dates.utc_weekday("at"),
        dates.utc_hour("at"),
    )
    assert [
        tuple(row.values())
        for row in evaluate(spark, date_parts, zip(timestamps), "at timestamp")
    ] == [
        (date(2025, 3, 2), date(2025, 3, 1), 0, 0),
        (date(2025, 3, 1), date(2025, 3, 1), 6, 23),
        (date(1969, 12, 31), date(1969, 12, 1), 3, 23),
    ]


def test_shift_timestamp_ignores_daylight_saving(spark):
    shifted = evaluate(
        spark,
        dates.shift_timestamp("at", timedelta(days=3)),
        [(utc("2025-04-04"),)],
        "at timestamp",
    )
    assert shifted == [utc("2025-04-07")]


def test_period_includes_start_and_excludes_end(spark):
    boundaries = [
        "2025-02-28 23:59:59.999999",
        "2025-03-01",
        "2026-03-31 23:59:59.999999",
        "2026-04-01",
    ]
    in_period = evaluate(
        spark, ANALYSIS_PERIOD.contains("at"), zip(map(utc, boundaries)), "at timestamp"
    )
    assert in_period == [False, True, True, False]
    assert Period.month_of(date(2025, 12, 31)) == Period(
        date(2025, 12, 1), date(2026, 1, 1)
    )


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    rate = rounded_ratio(F.col("a"), F.col("b"), digits=2, per=100)
    rows = [
        (23, 160),
        (-23, 160),
        (23 * 10**12 - 1, 160 * 10**12),
        (1, 0),
        (1, None),
        (6 * 10**15, 1),
    ]
    assert evaluate(spark, rate, rows, "a long, b long") == [
        14.38,
        -14.38,
        14.37,
        None,
        None,
        6e17,
    ]


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    max_count = 10**15 - 1
    fractions = [
        (max_count - 1, max_count),
        (max_count - 2, max_count - 1),
        (1, 3),
        (max_count // 3, max_count),
        (-1, 3),
        (1, -2),
        (0, 5),
        (6 * max_count, 1),
    ]
    sort_keys = evaluate(
        spark,
        F.array(*fraction_sort_key(F.col("a"), F.col("b"))),
        fractions,
        "a long, b long",
    )
    for key, fraction in zip(sort_keys, fractions):
        assert [key < other for other in sort_keys] == [
            Fraction(*fraction) < Fraction(*other) for other in fractions
        ]


def test_engagement_total_prefers_reported_value_and_defaults_null_sum_to_zero(spark):
    total = engagement_total(F.col("reported"), [F.col("a"), F.col("b")])
    rows = [(0, 5, 5), (None, 5, -2), (None, 5, None)]
    assert evaluate(spark, total, rows, "reported long, a long, b long") == [0, 3, 0]
