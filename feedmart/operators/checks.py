"""Count failures for many data quality checks with one scan per table and one shared shuffle.

Each check specifies a table, a row filter and a value expression. Only those values are shuffled,
after map-side aggregation, so even a heavily skewed key contributes just one row per task.

Probes are batched into groups (the `family` column). A row is emitted once per group, with a bitmask
of the members it matches. All row-level checks on a table form one group, which emits only failing rows.
Checks on the same value also form one group, so an id is shuffled once however many checks use it.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.frames import explode_non_null, create_local_df, union_all

_NO_VALUE = "NULL"


@dataclass(frozen=True)
class Probe:
    """Selects the SQL expression `value` from the rows of `table` that match the SQL predicate `where`.

    With `excuses` set, the probe supplies an allowlist of values, such as the keys of a parent table.
    """

    table: str
    where: str
    value: str = _NO_VALUE
    excuses: bool = False


@dataclass(frozen=True)
class Check:
    """A set of probes and the unit in which their failures are counted."""

    counts: Literal["rows", "values", "repeated_values"]
    probes: tuple[Probe, ...]

    @property
    def tables(self) -> set[str]:
        return {probe.table for probe in self.probes}


# Maps each probe group's key to its members.
_ProbeGroups = dict[tuple, list[tuple[Probe, ...]]]


def count_failures(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Mapping[tuple, Check],
    label_schema: str,
) -> DataFrame:
    """Return one row per check with its `label_schema` columns and its `failures` count, which may be 0.

    A DataFrame registered under several names is scanned once, and identical checks on it run once.
    """
    table_name_by_id = {id(df): name for name, df in tables.items()}
    probe_groups: _ProbeGroups = {}
    catalog_rows = [
        (*_register_probes(probe_groups, member), check.counts, *labels)
        for labels, check in checks.items()
        for member in _split_probes(
            [
                replace(p, table=table_name_by_id[id(tables[p.table])])
                for p in check.probes
            ]
        )
    ]
    catalog = create_local_df(
        spark, catalog_rows, f"family int, bit long, counts string, {label_schema}"
    )
    labels = catalog.columns[3:]
    if not checks:
        return catalog.select(*labels, F.lit(0).cast("long").alias("failures"))

    totals = _aggregate_probe_counts(tables, probe_groups)
    failures = F.coalesce(
        *(
            F.when(F.col("counts") == metric, F.col(metric))
            for metric in totals.columns[2:]
        )
    )
    bit_is_set = F.col("bits").bitwiseAND(F.col("bit")) != 0
    # Both sides have only a few rows per check, regardless of data volume.
    joined = catalog.coalesce(1).join(F.broadcast(totals), "family", "left")
    return joined.groupBy(*labels).agg(
        F.coalesce(F.sum(F.when(bit_is_set, failures)), F.lit(0)).alias("failures")
    )


def with_overall_status(
    results: DataFrame, status_col: str, pass_condition: Column
) -> DataFrame:
    """Add `status_col`, which is true if all rows meet `pass_condition`, without running the checks twice."""
    collected = results.agg(
        F.collect_list(F.struct("*")).alias("rows"),
        F.bool_and(pass_condition).alias(status_col),
    )
    return collected.select(F.inline("rows"), status_col)


def _split_probes(probes: list[Probe]) -> list[tuple[Probe, ...]]:
    """Split row-level probes, whose counts can be summed. Value probes must be evaluated together."""
    return (
        [(probe,) for probe in probes]
        if all(probe.value == _NO_VALUE for probe in probes)
        else [tuple(probes)]
    )


def _register_probes(
    probe_groups: _ProbeGroups, member: tuple[Probe, ...]
) -> tuple[int, int]:
    """Add `member` to its probe group if absent, and return the group index and the member's bit flag."""
    group_key = (member[0].table, member[0].value) if len(member) == 1 else member
    members = probe_groups.setdefault(group_key, [])
    if member not in members:
        members.append(member)
    return list(probe_groups).index(group_key), 1 << members.index(member)


def _aggregate_probe_counts(
    tables: Mapping[str, DataFrame], probe_groups: _ProbeGroups
) -> DataFrame:
    """Count matched `rows`, `values` and `repeated_values` per `family` and `bits`, excluding allowlisted values."""
    matches_by_table = defaultdict(list)
    for group_index, members in enumerate(probe_groups.values()):
        for probes in zip(*members):
            matches_by_table[probes[0].table].append(
                _probe_match_column(group_index, probes)
            )
    offsets = range(
        max(
            (
                len(group)
                for group in probe_groups.values()
                if group[0][0].value != _NO_VALUE
            ),
            default=1,
        )
    )

    def build_counts_struct(offset: int) -> Column:
        match_count = F.col(f"seen_{offset}")
        return F.struct(
            F.coalesce("faults", F.lit(1 << offset)).alias("bits"),
            F.sum(match_count).alias("rows"),
            F.count_if(match_count > 0).alias("values"),
            F.count_if(match_count > 1).alias("repeated_values"),
        )

    counts = [
        F.count_if(F.col("wanted").bitwiseAND(1 << offset) != 0).alias(f"seen_{offset}")
        for offset in offsets
    ]
    return (
        union_all(
            explode_non_null(tables[table], match_cols)
            for table, match_cols in matches_by_table.items()
        )
        .groupBy("family", "faults", "value")
        .agg(*counts, F.bool_or("excuses").alias("excused"))
        .filter(~F.col("excused"))
        .groupBy("family", "faults")
        .agg(F.array(*map(build_counts_struct, offsets)).alias("tallies"))
        .select("family", F.inline("tallies"))
    )


def _probe_match_column(group_index: int, probes: tuple[Probe, ...]) -> Column:
    """Build a struct recording which probes match a row, or null if none do.

    The match bitmask goes in `faults` for row-level probes and in `wanted` for value probes.
    """
    bitmask = " | ".join(
        f"if({probe.where}, {1 << offset}L, 0L)" for offset, probe in enumerate(probes)
    )
    failure_mask, match_mask = (
        (bitmask, "1L") if probes[0].value == _NO_VALUE else ("bigint(NULL)", bitmask)
    )
    struct_sql = (
        f"struct({group_index} AS family, {failure_mask} AS faults, {match_mask} AS wanted, "
        f"string({probes[0].value}) AS value, {probes[0].excuses} AS excuses)"
    )
    return F.expr(f"CASE WHEN ({bitmask}) != 0 THEN {struct_sql} END")
