"""Estimate each hospital file's price level, controlling for its mix of billing codes.

The model is log price = mean + file effect + code effect, with a ridge penalty of 1 on every
effect. The normal equations have one unknown per file and per code, too many to collect to the
driver, so they are solved by preconditioned conjugate gradient with vectors stored as DataFrames.
Each iteration is one join and one aggregation; its inner products are collected as observed metrics
during checkpointing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.analytics.prices import median_prices_by_file
from chargeloom.scaling.checkpoints import (
    Measured,
    checkpoint_with_metrics,
    checkpoint_and_measure,
)
from chargeloom.scaling.joins import join_lookup

MAX_STEPS = 1000

_MEMBER_KEY = ["kind", "member"]
_STATE_COLUMNS = ["diagonal", "effect", "residual", "direction"]


def fit_effects(charges: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return the ``observations`` count and ``factor``, exp(effect), for each file and each code.

    The matrix is diagonally dominant by a margin of 1, so the largest residual bounds the error in
    every effect. Iteration stops once that residual is within ``tolerance``.
    """
    edges = _build_edges(charges)
    state = checkpoint_and_measure(
        edges.groupBy(*_MEMBER_KEY)
        .agg((F.count("*") + 1).alias("diagonal"), F.sum("deviation").alias("residual"))
        .withColumns(
            {"effect": F.lit(0.0), "direction": F.col("residual") / F.col("diagonal")}
        )
    )
    metric_exprs = _conjugate_gradient_sums()
    for _ in range(MAX_STEPS):
        state = checkpoint_and_measure(
            _with_matrix_product(state, edges), **metric_exprs
        )
        if not state.rows or state.metrics["largest_residual"] <= tolerance:
            return state.frame.selectExpr(
                *_MEMBER_KEY, "diagonal - 1 AS observations", "exp(effect) AS factor"
            )
        state = _conjugate_gradient_step(state)
    raise RuntimeError(f"The price effects did not converge in {MAX_STEPS} steps.")


def _build_edges(charges: DataFrame) -> DataFrame:
    """Build file-code edges in both directions, each with its ``deviation`` from the mean log price."""
    observations, metrics = checkpoint_with_metrics(
        median_prices_by_file(charges), mean=F.avg(F.log("units"))
    )
    file = (F.lit("file"), "source_file")
    code = (F.lit("code"), "code")
    endpoints = F.stack(F.lit(2), *file, *code, *code, *file)
    return observations.select(
        endpoints.alias(*_MEMBER_KEY, "other_kind", "other_member"),
        (F.log("units") - F.lit(metrics["mean"])).alias("deviation"),
    )


def _with_matrix_product(state: Measured, edges: DataFrame) -> DataFrame:
    """Add the matrix-vector ``product``: diagonal * direction plus the neighbours' directions."""
    directions = state.narrowed(state.frame.select(*_MEMBER_KEY, "direction"))
    off_diagonal_terms = join_lookup(edges, directions, _MEMBER_KEY).selectExpr(
        "other_kind AS kind", "other_member AS member", "direction AS term"
    )
    return (
        state.frame.withColumn("term", F.col("diagonal") * F.col("direction"))
        .unionByName(off_diagonal_terms, allowMissingColumns=True)
        .groupBy(*_MEMBER_KEY)
        .agg(
            *(F.max(name).alias(name) for name in _STATE_COLUMNS),
            F.sum("term").alias("product"),
        )
    )


def _conjugate_gradient_sums() -> dict[str, Column]:
    diagonal, residual, product = map(F.col, ("diagonal", "residual", "product"))
    return {
        "residual_norm": F.sum(residual * residual / diagonal),
        "overlap": F.sum(residual * product / diagonal),
        "product_norm": F.sum(product * product / diagonal),
        "curvature": F.sum(F.col("direction") * product),
        "largest_residual": F.max(F.abs(residual)),
    }


def _conjugate_gradient_step(state: Measured) -> Measured:
    """Take an exact line search step and compute the next conjugate direction."""
    sums = state.metrics
    norm = sums["residual_norm"]
    step_size = norm / sums["curvature"]
    next_norm = max(
        norm - 2 * step_size * sums["overlap"] + step_size**2 * sums["product_norm"], 0
    )
    direction = F.col("direction")
    residual = F.col("residual") - step_size * F.col("product")
    updates = {
        "effect": F.col("effect") + step_size * direction,
        "residual": residual,
        "direction": residual / F.col("diagonal") + next_norm / norm * direction,
    }
    return state.narrowed(state.frame.withColumns(updates).drop("product"))
