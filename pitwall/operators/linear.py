"""Solver for large sparse linear systems ``x = b + M x``, built on joins and aggregations.

Plain fixed-point iteration takes a hundred shuffles or more to converge. Instead, each cycle runs
a few iterations as one query, then applies the linear combination of those steps and of recent
cycles' corrections that minimises the residual. This is LGMRES (Baker, Jessup and Manteuffel,
2005). Only the inner products of those few vectors are collected to the Spark driver.
"""

import logging
import math
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import join_group_summary, lookup_join
from pitwall.operators.shaping import summarise, union_all
from pitwall.scratch import RollingCheckpoint, materialize

log = logging.getLogger(__name__)

STEPS_PER_CYCLE = 8
HISTORY_CYCLES = 2


class ConvergenceError(ArithmeticError):
    """Raised when the solver's error stops decreasing before it reaches the tolerance."""


class Solution(NamedTuple):
    """Solver result: the node key columns with ``x``, the iteration count and an error bound."""

    values: DataFrame
    steps: int
    error: float


def solve_fixed_point(
    constants: DataFrame,
    weights: DataFrame,
    node_keys: Sequence[str],
    tolerance: float = 1e-6,
    patience: int = 20,
) -> Solution:
    """Solve ``x[to] = b[to] + sum(weight * x[from])``, assuming fixed-point iteration converges.

    ``constants`` has one row per node: the ``node_keys`` columns, ``b``, and ``leverage``, the
    factor by which that node's residual can affect the caller's result. ``weights`` has one row per
    term: the source's ``node_keys`` columns, the target's as ``to_<name>``, and ``weight``.

    Runs until the error is within ``tolerance``. Raises ``ConvergenceError`` if the best error does
    not improve for ``patience`` consecutive cycles.
    """
    # Integer ids join and aggregate much faster than composite keys.
    nodes = materialize(
        constants.selectExpr(
            *node_keys, "b", "leverage", "monotonically_increasing_id() AS _id"
        )
    )
    terms = materialize(_index_terms(weights, nodes, node_keys))
    state = nodes.selectExpr("_id", "leverage", "0D AS x", "double(b) AS r0")

    checkpoint = RollingCheckpoint(constants.sparkSession)
    best_error, best_cycle = math.inf, 0
    for cycle in count(1):
        state = _update_solution(checkpoint.replace(_with_residuals(state, terms)))
        error = (
            summarise(state, worst="coalesce(max(abs(r0) * leverage), 0)").first().worst
        )
        log.debug("Error after cycle %d: %.3g", cycle, error)
        if error <= tolerance:
            values = nodes.join(state, "_id").select(*node_keys, "x")
            return Solution(values, cycle * STEPS_PER_CYCLE, error)
        if error < best_error:
            best_error, best_cycle = error, cycle
        elif cycle - best_cycle >= patience:
            raise ConvergenceError(
                f"The error stays at {best_error:.3g} or more; {tolerance:g} is wanted"
            )


def _index_terms(
    weights: DataFrame, nodes: DataFrame, node_keys: Sequence[str]
) -> DataFrame:
    targets = nodes.selectExpr(
        *(f"{name} AS to_{name}" for name in node_keys), "_id AS target"
    )
    edges = join_group_summary(weights, nodes, node_keys, "inner").join(
        targets, targets.columns[:-1]
    )
    return edges.select("_id", "target", "weight")


def _with_residuals(state: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the residual for each step of a cycle, ``r<step> = M r<step - 1>``.

    Each step shuffles only its own residual. The residuals are pivoted into columns at the end,
    where Spark reuses each step's shuffle exchange instead of recomputing it.
    """
    # Filter nulls up front: filters inferred from a downstream join would prevent exchange reuse.
    terms = terms.filter("_id IS NOT NULL AND target IS NOT NULL")
    steps = range(1, STEPS_PER_CYCLE + 1)
    residual = state.selectExpr("_id", "r0 AS r")
    step_residuals = []
    for step in steps:
        joined = lookup_join(terms, residual, "_id")
        residual = summarise(joined, [F.expr("target AS _id")], r="sum(weight * r)")
        step_residuals.append(residual.withColumn("step", F.lit(step)))
    pivot_exprs = {f"r{step}": f"sum(r) FILTER (WHERE step = {step})" for step in steps}
    residuals = summarise(
        union_all(step_residuals).repartition("_id"), ["_id"], **pivot_exprs
    )
    return state.join(residuals, "_id", "left").selectExpr(
        *state.columns, *(f"coalesce({name}, 0D) AS {name}" for name in pivot_exprs)
    )


def _update_solution(state: DataFrame) -> DataFrame:
    """Add the best combination of search directions to ``x`` and store the residual in ``r0``."""
    history_indices = [j for j in range(HISTORY_CYCLES) if f"move{j}" in state.columns]
    # Map each search direction to the residual reduction it produces.
    reductions = {f"r{j}": f"(r{j} - r{j + 1})" for j in range(STEPS_PER_CYCLE)}
    reductions |= {f"move{j}": f"gain{j}" for j in history_indices}
    coefficients = _min_residual_coefficients(
        _inner_products(state, [*reductions.values(), "r0"])
    )

    def build_weighted_sum(vectors: Sequence[str]) -> str:
        weights = coefficients or [1.0] * STEPS_PER_CYCLE + [0.0] * len(history_indices)
        return " + ".join(
            f"{weight!r}D * {v}" for weight, v in zip(weights, vectors, strict=True)
        )

    correction = build_weighted_sum([*reductions])
    reduction = build_weighted_sum([*reductions.values()])
    history_exprs = [f"{correction} AS move0", f"{reduction} AS gain0"]
    for j in history_indices[: HISTORY_CYCLES - 1]:
        history_exprs += [f"move{j} AS move{j + 1}", f"gain{j} AS gain{j + 1}"]
    return state.selectExpr(
        "_id",
        "leverage",
        f"x + ({correction}) AS x",
        f"r0 - ({reduction}) AS r0",
        *(history_exprs if coefficients else []),
    )


def _inner_products(state: DataFrame, vectors: Sequence[str]) -> np.ndarray:
    products_df = summarise(
        state.selectExpr(
            "*", f"posexplode(array({', '.join(vectors)})) AS (row, value)"
        ),
        ["row"],
        **{
            f"product_{index}": f"sum(value * {vector})"
            for index, vector in enumerate(vectors)
        },
    )
    products = np.zeros((len(vectors), len(vectors)))
    for row_index, *sums in products_df.collect():
        products[row_index] = sums
    return products


def _min_residual_coefficients(products: np.ndarray) -> list[float] | None:
    """Return the least-squares coefficients that approximate the last vector from the others.

    Returns None unless the fit at least halves the squared residual norm. Restarted GMRES can
    stagnate, so such a cycle falls back to plain fixed-point iteration, which does not.
    """
    gram = products[:-1, :-1]
    rhs = products[:-1, -1]
    residual_norm_sq = products[-1, -1]
    scale = np.sqrt(gram.diagonal())
    scale[scale == 0] = 1
    coefficients = (
        np.linalg.lstsq(gram / np.outer(scale, scale), rhs / scale, rcond=1e-15)[0]
        / scale
    )
    return coefficients.tolist() if coefficients @ rhs >= residual_norm_sq / 2 else None
