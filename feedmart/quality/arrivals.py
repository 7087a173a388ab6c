"""Monitor the latency, volume and arrival order of source loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    utc_date,
    utc_month,
)
from feedmart.functions.parsing import is_blank
from feedmart.functions.ratios import sum_or_zero
from feedmart.operators.distribution import value_distribution, percentile
from feedmart.operators.frames import union_all
from feedmart.operators.ranking import first_per_group
from feedmart.sources.tables import (
    CHILD_SOURCES,
    DATED_SOURCES,
    LINEAGE_COLUMNS,
    MAX_LATENESS_HOURS,
    SOURCES,
    RawTables,
    Source,
)

VOLUME_BASELINE_DAYS = 28
VOLUME_ANOMALY_FACTOR = 4


def load_lateness(raw: RawTables) -> DataFrame:
    """Summarise the lag from each key's event time to its first load, per table and load month."""
    lag, kind = F.col("lag"), F.col("kind")
    arrivals = union_all(
        _first_arrivals(source, raw[source.name]) for source in DATED_SOURCES
    ).withColumns(
        {
            "kind": F.when(F.isnull(lag), "undated")
            .when(lag < 0, "future_dated")
            .otherwise("dated"),
            "lag": F.greatest(lag, F.lit(0)),
        }
    )
    conditions = {
        "arrivals": F.lit(True),
        "undated": kind == "undated",
        "future_dated": kind == "future_dated",
        "late": lag > MAX_LATENESS_HOURS * MICROS_PER_HOUR,
    }
    return (
        value_distribution(arrivals, ["table_name", "load_month", "kind"], "lag")
        .withColumn("hours", F.when(kind == "dated", lag / MICROS_PER_HOUR))
        .groupBy("table_name", "load_month")
        .agg(
            *(
                sum_or_zero(F.when(condition, F.col("ties"))).alias(name)
                for name, condition in conditions.items()
            ),
            percentile("hours", 50).alias("median_lag_hours"),
            percentile("hours", 99).alias("p99_lag_hours"),
        )
    )


def load_volumes(raw: RawTables) -> DataFrame:
    """Compare each table's daily row count, from the first load to the last, with its prior 28-day median.

    Row-level checks cannot detect missing or partial loads. These are reported here as 'missing' or 'low'.
    """
    daily_counts = (
        union_all(
            raw[s.name].select(F.lit(s.name).alias("table_name"), "loaded_at")
            for s in SOURCES
        )
        .groupBy("table_name", utc_date("loaded_at").alias("load_date"))
        .agg(F.count("*").alias("row_count"))
    )
    date_spine = (
        daily_counts.agg(
            F.sequence(F.min("load_date"), F.max("load_date")).alias("days")
        )
        .select(F.explode("days").alias("load_date"))
        .withColumn("table_name", F.explode(F.lit([source.name for source in SOURCES])))
    )
    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("load_date")
        .rowsBetween(-VOLUME_BASELINE_DAYS, -1)
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    status = (
        F.when(F.zeroifnull(baseline) == 0, "no_baseline")
        .when(row_count == 0, "missing")
        .when(row_count * VOLUME_ANOMALY_FACTOR < baseline, "low")
        .when(row_count > VOLUME_ANOMALY_FACTOR * baseline, "high")
        .otherwise("ok")
    )
    return (
        date_spine.join(daily_counts, ["table_name", "load_date"], "left")
        .fillna(0)
        .withColumn("usual_rows", F.percentile(row_count, 0.5).over(baseline_window))
        .withColumn("status", status)
    )


def parent_waits(raw: RawTables) -> DataFrame:
    """Report how often each child table references content that is not loaded yet, and the delay until it is.

    This distinguishes orphans with late-arriving parents from those whose parent never arrived.
    """
    return union_all(_parent_arrival_delays(source, raw) for source in CHILD_SOURCES)


def _first_arrivals(source: Source, df: DataFrame) -> DataFrame:
    keyed = df.filter(~is_blank(F.col(source.key))).select(
        source.typed(source.key).alias("key"),
        source.typed(source.time_column).alias("happened_at"),
        *LINEAGE_COLUMNS,
    )
    return first_per_group(keyed, ["key"], LINEAGE_COLUMNS).select(
        F.lit(source.name).alias("table_name"),
        utc_month("loaded_at").alias("load_month"),
        micros_between("happened_at", "loaded_at").alias("lag"),
    )


def _parent_arrival_delays(source: Source, raw: RawTables) -> DataFrame:
    def get_first_load_times(
        table_source: Source, column: str, alias: str
    ) -> DataFrame:
        df = raw[table_source.name].filter(~is_blank(F.col(column)))
        return df.groupBy(table_source.typed(column).alias("content_id")).agg(
            F.min("loaded_at").alias(alias)
        )

    delay_hours = micros_between("named_at", "arrived_at") / MICROS_PER_HOUR
    return (
        get_first_load_times(source, source.parent_column, "named_at")
        .join(
            get_first_load_times(source.parent, source.parent.key, "arrived_at"),
            "content_id",
            "left",
        )
        .groupBy(F.lit(source.name).alias("table_name"))
        .agg(
            F.count("*").alias("contents"),
            F.count_if(F.isnull("arrived_at")).alias("never_arrived"),
            F.count_if(delay_hours > 0).alias("arrived_later"),
            F.avg(F.when(delay_hours > 0, delay_hours)).alias("mean_wait_hours"),
            F.max(F.when(delay_hours > 0, delay_hours)).alias("max_wait_hours"),
        )
    )
