"""Resample a corpus to meet token targets using entropy balancing (Hainmueller, 2012).

A *constraint* sets the number of tokens to sample from documents with a given column value, such as a source or a
language. Among all sampling rates that satisfy the constraints, those that minimise per-token KL divergence from the
corpus are ``min(max_copies, exp(sum of the multipliers of a document's constraints))``. The Lagrange multipliers
minimise a convex dual, solved with Newton's method. Spark aggregates the gradient and Hessian over *cells*: strata
of documents that share the same constraints and therefore the same rate.

Each document gets ``floor(rate)`` copies. The fractional part becomes a per-cell token budget: documents get one
extra copy in seeded random order while they fit, followed by the document that best fills the remaining budget.
"""

from collections.abc import Hashable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from gridseer.llm.documents import apply_to_texts, unique_column_name
from gridseer.llm.staging import checkpoint_and_release, checkpoint_result
from gridseer.llm.words import split_on_whitespace
from gridseer.operators.joins import join_lookup
from gridseer.session import create_local_dataframe

# Target token counts, keyed by column and then by value. ``None`` is treated as a regular value.
Targets = Mapping[str, Mapping[Hashable, float]]

# Limit on terms held on the driver: one multiplier per constraint and one entry per co-occurring constraint pair.
MAX_TERMS = 2_000_000


@dataclass(frozen=True)
class MixingConfig:
    """Sampling and solver settings. ``tolerance`` is the relative error allowed on each target before rounding."""

    max_copies: int = 3
    seed: int = 0
    tolerance: float = 1e-7
    max_iterations: int = 100


def word_count(texts: Column) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return apply_to_texts(
        lambda batch: pa.array(np.diff(split_on_whitespace(batch).offsets)),
        texts,
        "long",
    )


def sum_sizes_by(docs: DataFrame, column: str) -> dict[Hashable, int]:
    """Return the total document ``size`` for each value of ``column``."""
    totals = _collect_terms(
        docs.groupBy(column).agg(F.coalesce(F.sum("size"), F.lit(0)))
    )
    return dict(zip(*(values.to_pylist() for values in totals.columns), strict=True))


def allocate_by_weight(
    sizes: Mapping[Hashable, int],
    weights: Mapping[Hashable, float],
    total: float,
    max_copies: int,
) -> dict[Hashable, float]:
    """Allocate ``total`` by positive weights, redistributing any excess over ``max_copies`` times a group's size."""
    targets = {}
    remaining_weight = sum(weights.values())
    for group in sorted(weights, key=lambda group: sizes[group] / weights[group]):
        targets[group] = min(
            float(max_copies * sizes[group]), total * weights[group] / remaining_weight
        )
        total = total - targets[group]
        remaining_weight = remaining_weight - weights[group]
    return targets


def mix_documents(
    docs: DataFrame, targets: Targets, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Add each document's sampling ``rate`` and number of ``copies``.

    The input needs ``doc_id``, ``size`` (in tokens) and the constrained columns. Existing ``rate`` and ``copies``
    columns are overwritten and all others are preserved. Values without a target are unconstrained, a null size
    counts as 0, and documents with no tokens get no copies.

    The seeded sampling hash depends only on id and size, so reruns are deterministic and rows with the same id and
    size (including null ids) get the same number of copies. Raises ``ValueError`` if the targets cannot be met
    within ``max_copies``.
    """
    cell_col = unique_column_name(docs, "cell")
    plan_col = unique_column_name(docs, "plan")
    size = F.coalesce(F.col("size").cast("long"), F.lit(0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", size), 1)
    docs = docs.withColumn(cell_col, F.struct(*targets))

    def build_plans() -> DataFrame:
        draws = checkpoint_and_release(
            docs.select(
                F.col(cell_col).alias("cell"), draw.alias("draw"), size.alias("size")
            )
        )
        cells = draws.groupBy("cell").agg(
            F.sum("size").alias("tokens"), F.count("*").alias("n_rows")
        )
        cells = checkpoint_and_release(_with_constraints(cells, targets))
        return _plan_rounding(
            draws.filter("size > 0"),
            _with_rates(cells, _solve_dual(cells, targets, config), config),
            config,
        )

    plans = checkpoint_result(docs.sparkSession, build_plans)
    docs_with_plan = join_lookup(
        docs, plans.toDF(cell_col, plan_col), [cell_col], at_most=plans.count()
    )
    rate, cutoff, filler_draw = (
        F.col(plan_col)[name] for name in ("rate", "cut", "filler")
    )
    has_extra_copy = F.coalesce((draw < cutoff) | (draw == filler_draw), F.lit(False))
    copies = (
        F.when(size > 0, F.floor(rate) + has_extra_copy.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    return docs_with_plan.withColumns({"rate": rate, "copies": copies}).drop(
        cell_col, plan_col
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    return mixed_docs.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _with_constraints(cells: DataFrame, targets: Targets) -> DataFrame:
    """Add a ``constraints`` array with each cell's constraint indices, assigned in ``targets`` order."""
    cells = cells.withColumn("constraints", F.array().cast("array<int>"))
    offset = 0
    for column, values in targets.items():
        value_type = cells.schema["cell"].dataType[column].dataType
        schema = StructType(
            [StructField("number", IntegerType()), StructField("value", value_type)]
        )
        index_lookup = create_local_dataframe(
            cells.sparkSession, enumerate(values, offset), schema
        )
        # Wrap the join key in an array to make the join null-safe.
        cells = cells.withColumn("value", F.array(F.col("cell")[column]))
        cells = join_lookup(
            cells,
            index_lookup.withColumn("value", F.array("value")),
            ["value"],
            at_most=len(values),
        )
        cells = cells.withColumn(
            "constraints",
            F.array_compact(F.array_append("constraints", F.col("number"))),
        )
        cells = cells.drop("value", "number")
        offset = offset + len(values)
    return cells


def _with_rates(
    cells: DataFrame, multipliers: np.ndarray, config: MixingConfig
) -> DataFrame:
    def compute_rates(constraints: pa.Array) -> pa.Array:
        cell_indices = constraints.value_parent_indices().to_numpy()
        constraint_ids = constraints.flatten().to_numpy()
        exponents = np.bincount(
            cell_indices, multipliers[constraint_ids], len(constraints)
        )
        rates = np.minimum(np.exp(exponents), config.max_copies)
        return pa.array(
            np.where(
                abs(rates - rates.round()) <= 2 * config.tolerance * rates,
                rates.round(),
                rates,
            )
        )

    return cells.withColumn("rate", F.arrow_udf(compute_rates, "double")("constraints"))


def _solve_dual(cells: DataFrame, targets: Targets, config: MixingConfig) -> np.ndarray:
    """Solve for the multipliers with a regularised Newton method, starting from zero.

    Adding the absolute gradient to the Hessian's diagonal bounds the step size where the exponential is steep or the
    cap flattens the dual, and handles redundant constraints. This damping vanishes at the optimum, so convergence
    stays quadratic without a line search.
    """
    target_tokens = np.array(
        [tokens for values in targets.values() for tokens in values.values()], float
    )
    multipliers = np.where(target_tokens > 0, 0.0, -np.inf)
    for _ in range(config.max_iterations):
        rows, columns, sampled_tokens, hessian = _compute_moments(
            _with_rates(cells, multipliers, config), config
        )
        gradient = (
            np.bincount(rows, sampled_tokens * (rows == columns), len(target_tokens))
            - target_tokens
        )
        if np.all(abs(gradient) <= config.tolerance * target_tokens):
            return multipliers
        multipliers -= _conjugate_gradients(
            rows, columns, hessian, abs(gradient) + 1e-9 * (target_tokens + 1), gradient
        )
    raise ValueError(
        f"the targets cannot be met with at most {config.max_copies} copies of a document"
    )


def _compute_moments(cells: DataFrame, config: MixingConfig) -> list[np.ndarray]:
    """Return, per co-occurring constraint pair, both indices and the tokens sampled in total and in uncapped cells."""
    sampled_tokens = F.col("tokens") * F.col("rate")
    pairs = cells.withColumn("one", F.explode("constraints")).withColumn(
        "other", F.explode("constraints")
    )
    uncapped_tokens = F.when(
        F.col("rate") < config.max_copies, sampled_tokens
    ).otherwise(0)
    sums = _collect_terms(
        pairs.groupBy("one", "other").agg(F.sum(sampled_tokens), F.sum(uncapped_tokens))
    )
    return [
        values.to_numpy()
        for values in sums.sort_by(
            [("one", "ascending"), ("other", "ascending")]
        ).columns
    ]


def _conjugate_gradients(
    rows: np.ndarray,
    columns: np.ndarray,
    entries: np.ndarray,
    ridge: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve a sparse positive definite system with Jacobi-preconditioned conjugate gradients.

    A diagonal system, such as one from a single target column, converges in one step.
    """
    n = len(rhs)
    diagonal = np.bincount(rows, entries * (rows == columns), n) + ridge
    solution, residual = np.zeros(n), rhs
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(2 * n):
        if error <= 1e-20 * initial_error:
            break
        matvec = np.bincount(rows, entries * direction[columns], n) + ridge * direction
        step_size = error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return solution


def _plan_rounding(
    draws: DataFrame, cells: DataFrame, config: MixingConfig
) -> DataFrame:
    """Return each ``cell`` with its rounding ``plan``, a struct of ``rate``, ``cut`` and ``filler``.

    Documents whose draw is below ``cut`` or equal to ``filler`` get one extra copy. To avoid sorting a whole cell,
    its n draws are aggregated into about sqrt(n) range buckets, and only the bucket containing the cutoff is searched.
    """
    n_cells, max_rows = cells.agg(F.count("*"), F.max("n_rows")).first()
    bucket_bits = (max_rows or 0).bit_length() // 2
    extra_tokens = F.round((F.col("rate") - F.floor("rate")) * F.col("tokens")).cast(
        "long"
    )
    cells = cells.select(
        "cell", "rate", F.least(extra_tokens, F.col("tokens") - 1).alias("room")
    )
    draws = draws.withColumn("slice", F.shiftright("draw", 63 - bucket_bits))

    cutoff_buckets = _find_first_over_budget(
        join_lookup(draws, cells, ["cell"], "inner", n_cells), "slice"
    )
    cutoffs = checkpoint_and_release(
        _find_first_over_budget(
            join_lookup(draws, cutoff_buckets, ["cell", "slice"], "inner", n_cells),
            "draw",
        )
    )
    cutoffs = cutoffs.withColumnRenamed("draw", "cut")
    candidates = join_lookup(draws, cutoffs, ["cell"], "inner", n_cells).filter(
        "draw >= cut AND size < 2 * room"
    )
    gaps = candidates.groupBy("cell", "room", "draw").agg(
        F.abs(F.sum("size") - F.col("room")).alias("gap")
    )
    fillers = (
        gaps.filter("gap < room")
        .groupBy("cell")
        .agg(F.min(F.struct("gap", "draw"))["draw"].alias("filler"))
    )
    plans = cells.join(cutoffs, "cell", "left").join(fillers, "cell", "left")
    return plans.select("cell", F.struct("rate", "cut", "filler").alias("plan"))


def _find_first_over_budget(draws: DataFrame, order_col: str) -> DataFrame:
    """Return, per cell, the first ``order_col`` value at which the cumulative size exceeds the budget in ``room``.

    In the result, ``room`` is the budget remaining before that value.
    """
    totals = draws.groupBy("cell", "room", order_col).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("cell").orderBy(order_col)
    ) - F.col("size")
    return (
        totals.withColumn("room", F.col("room") - preceding_size)
        .filter("room >= 0 AND room < size")
        .drop("size")
    )


def _collect_terms(terms: DataFrame) -> pa.Table:
    table = terms.limit(MAX_TERMS + 1).toArrow()
    if len(table) > MAX_TERMS:
        raise ValueError(
            f"a mix can balance at most {MAX_TERMS:,} constraints and pairs of them"
        )
    return table
