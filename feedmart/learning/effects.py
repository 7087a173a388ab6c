"""Estimate the separate effects of account, weekday and format on ln(1 + rate) by ridge regression.

Given the weekday and format effects, each account effect has a closed form. Substituting it leaves
normal equations for weekdays and formats whose matrix is the identity plus a sum of rank-one terms
`weight * v v'`, one per account and one per (weekday, format) pair. Formats are free text, so terms
and coefficients are kept in DataFrames, and the system is solved by preconditioned conjugate gradients.

The ridge penalty keeps every eigenvalue at 1 or more, so the residual norm used as the stopping
criterion bounds the error of all effects.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.models.selections import filter_known_account_content
from feedmart.operators.joins import salted_join
from feedmart.period import Period
from feedmart.sources.scratch import materialize

TOLERANCE = 1e-6
PRECONDITIONER_BLOCK_SIZE = 256

_COEFFICIENT_KEY = ["factor", "level"]


def estimate_adjusted_effects(
    content: DataFrame, period: Period, block_size: int = PRECONDITIONER_BLOCK_SIZE
) -> DataFrame:
    """Return each factor level's content count and `multiplier` on 1 + rate, controlling for the other factors.

    `block_size` sets the size of the preconditioner block. It affects the iteration count, not the result.
    """
    design_entries = _build_design_entries(content, period)
    accounts = materialize(
        design_entries.filter(F.col("factor") == "weekday")
        .groupBy("account_name")
        .agg(F.sum("contents").alias("contents"), F.sum("excess").alias("excess"))
    )
    level_counts = materialize(
        design_entries.groupBy("account_name", *_COEFFICIENT_KEY).agg(
            F.sum("contents").alias("uses")
        )
    )
    solution = _solve(
        _build_equation_terms(design_entries, level_counts, accounts), block_size
    )

    explained = (
        salted_join(
            level_counts, solution, _COEFFICIENT_KEY, spread_by=["account_name"]
        )
        .groupBy("account_name")
        .agg(F.sum(F.col("uses") * F.col("effect")).alias("explained"))
    )
    account_effects = accounts.join(explained, "account_name").select(
        F.lit("account").alias("factor"),
        F.col("account_name").alias("level"),
        "contents",
        ((F.col("excess") - F.col("explained")) / (F.col("contents") + 1)).alias(
            "effect"
        ),
    )
    shared_effects = (
        level_counts.groupBy(*_COEFFICIENT_KEY)
        .agg(F.sum("uses").alias("contents"))
        .join(solution, _COEFFICIENT_KEY)
    )
    return account_effects.unionByName(shared_effects).select(
        *_COEFFICIENT_KEY, "contents", F.exp("effect").alias("multiplier")
    )


def _build_design_entries(content: DataFrame, period: Period) -> DataFrame:
    """Return a weekday row and a format row per (account, weekday, format) cell, with its `excess` over the mean."""
    cells = materialize(
        filter_known_account_content(content, period)
        .filter(F.isnotnull("content_format") & (F.col("engagement_rate") >= 0))
        .groupBy("account_name", F.col("weekday").cast("string"), "content_format")
        .agg(
            F.count("*").alias("contents"),
            F.sum(F.log1p("engagement_rate")).alias("total"),
        )
    )
    mean = cells.agg(F.zeroifnull(F.sum("total") / F.sum("contents"))).first()[0]
    factor_levels = F.create_map(
        F.lit("weekday"), "weekday", F.lit("format"), "content_format"
    )
    excess = F.col("total") - mean * F.col("contents")
    return cells.select(
        "*", excess.alias("excess"), F.explode(factor_levels).alias(*_COEFFICIENT_KEY)
    )


def _build_equation_terms(
    design_entries: DataFrame, level_counts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the entries of each term's vector v in `uses`. The right-hand side is the sum of `excess * v`."""
    pair_terms = design_entries.groupBy(
        F.concat_ws(":", "weekday", "content_format").alias("term"), *_COEFFICIENT_KEY
    ).agg(
        F.lit(1.0).alias("uses"),
        F.sum("contents").alias("weight"),
        F.sum("excess").alias("excess"),
    )
    account_weight = -1 / (F.col("contents") + 1)
    account_terms = salted_join(
        level_counts, accounts, ["account_name"], spread_by=_COEFFICIENT_KEY
    ).select(
        F.concat(F.lit("account:"), "account_name").alias("term"),
        *_COEFFICIENT_KEY,
        "uses",
        account_weight.alias("weight"),
        (account_weight * F.col("excess")).alias("excess"),
    )
    return materialize(pair_terms.unionByName(account_terms))


def _solve(terms: DataFrame, block_size: int) -> DataFrame:
    """Solve for each coefficient's `effect` by preconditioned conjugate gradients."""
    state = materialize(
        terms.groupBy(*_COEFFICIENT_KEY).agg(
            F.expr("1 + sum(weight * uses * uses) AS diagonal"),
            F.expr("sum(excess * uses) AS residual"),
            F.lit(0.0).alias("effect"),
            F.lit(0.0).alias("direction"),
        )
    )
    precondition = _build_preconditioner(terms, state, block_size)
    residual = F.col("residual")
    direction = F.col("direction")
    product = F.col("product")
    prev_rho = 1.0
    while _collect_sum(state, residual * residual) > TOLERANCE**2:
        preconditioned_residual = precondition(state)
        rho = _collect_sum(state, residual * preconditioned_residual)
        state = state.withColumn(
            "direction", preconditioned_residual + rho / prev_rho * direction
        )
        state = materialize(_with_matrix_vector_product(state, terms))
        step = rho / _collect_sum(state, direction * product)
        prev_rho = rho
        state = state.withColumns(
            {
                "effect": F.col("effect") + step * direction,
                "residual": residual - step * product,
            }
        )
    return state.select(*_COEFFICIENT_KEY, "effect")


def _with_matrix_vector_product(state: DataFrame, terms: DataFrame) -> DataFrame:
    """Set the solver state's `product` column to the system matrix multiplied by `direction`."""
    projections = (
        salted_join(
            terms,
            state.select(*_COEFFICIENT_KEY, "direction"),
            _COEFFICIENT_KEY,
            spread_by=["term"],
        )
        .groupBy("term")
        .agg(F.expr("sum(uses * direction) AS projection"))
    )
    sums = (
        salted_join(terms, projections, ["term"], spread_by=_COEFFICIENT_KEY)
        .groupBy(*_COEFFICIENT_KEY)
        .agg(F.expr("sum(weight * uses * projection) AS product"))
    )
    return (
        state.drop("product")
        .join(sums, _COEFFICIENT_KEY)
        .withColumn("product", F.col("direction") + F.col("product"))
    )


def _build_preconditioner(
    terms: DataFrame, state: DataFrame, block_size: int
) -> Callable[[DataFrame], Column]:
    """Build a Jacobi preconditioner with one dense block covering the `block_size` largest diagonal entries."""
    key = F.concat_ws(":", *_COEFFICIENT_KEY)
    block_keys = [
        row[0]
        for row in state.orderBy(F.desc("diagonal"), *_COEFFICIENT_KEY)
        .select(key)
        .take(block_size)
    ]
    block_index = (
        F.array_position(F.lit(block_keys).cast("array<string>"), key) - 1
    ).cast("int")
    entries = (
        terms.filter(block_index >= 0)
        .groupBy("term", "weight")
        .agg(F.collect_list(F.struct(block_index, "uses")).alias("vector"))
        .select("*", F.inline("vector").alias("row", "row_uses"))
        .select("*", F.inline("vector").alias("column", "column_uses"))
        .groupBy("row", "column")
        .agg(F.expr("sum(weight * row_uses * column_uses)"))
    )
    block = np.eye(len(block_keys))
    for row, column, value in entries.collect():
        block[row, column] += value

    def precondition(state_df: DataFrame) -> Column:
        residuals = [
            value
            for _, value in sorted(
                state_df.filter(block_index >= 0)
                .select(block_index, "residual")
                .collect()
            )
        ]
        block_solution = F.lit(np.linalg.solve(block, residuals).tolist())
        return F.coalesce(
            F.get(block_solution, block_index), F.col("residual") / F.col("diagonal")
        )

    return precondition


def _collect_sum(state: DataFrame, values: Column) -> float:
    return state.agg(F.zeroifnull(F.sum(values))).first()[0]
