"""Matrix factorization by alternating least squares (ALS).

The loss sums, over all ratings, the squared error plus ``reg_param`` times the squared L2 norms of the user and item
vectors (Zhou et al., 2008). This is the same model as ``pyspark.ml.recommendation.ALS``, which is also available in
:mod:`tastegrid.operators.spark_ml`. Unlike that estimator, these functions split hot users and items across tasks,
support 64-bit ids and warm starts, and train multiple models on one copy of the ratings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tastegrid.columns import OTHER_SIDE
from tastegrid.functions.ratings import filter_valid_ratings
from tastegrid.kernels import arrays
from tastegrid.model import AlsSettings, FactorModel
from tastegrid.operators.alternation import (
    MAX_FLOAT_RATING,
    AlsTrainer,
    JoinAlsTrainer,
    TrainingRun,
    aggregate_pairs,
    to_unaggregated_pairs,
)
from tastegrid.operators.blocked import BlockedAlsTrainer, BlockedMatrix
from tastegrid.operators.least_squares import pack_features, solve_ridge_per_key
from tastegrid.session import core_count
from tastegrid.sources.tables import create_local_dataframe
from tastegrid.sources.workspace import ScratchSpace, checkpoint_table

# Implicit-feedback defaults, for predicting which pairs get rated. Regularization scales with the loss weights (Rendle
# et al., 2022), so doubling the users leaves the item factors unchanged and the same values suit any dataset size.
IMPLICIT_SETTINGS = AlsSettings(reg_param=0.04, implicit_confidence=100.0)

# Memory budget for the item factors of all runs in one pass: 400,000 double-precision vectors at rank 75.
MAX_ITEM_BYTES = 256 << 20
ITEM_OVERHEAD_BYTES = 64

# Target number of ratings per core in one pass, summed over its runs.
PASS_RATINGS_PER_CORE = 3_500_000

# Runs share a pass regardless of size if each gets this many cores. Every task emits one set of partial item sums, so
# four concurrent runs shuffle no more data than a single run using all cores.
CORES_PER_RUN = 3

# Callback that persists the factors after a given iteration and returns the persisted DataFrame.
Saver = Callable[[DataFrame, int], DataFrame]


def _checkpoint_vectors(vectors: DataFrame, iteration: int) -> DataFrame:
    return checkpoint_table(vectors, f"vectors-{iteration}", ["side"])


def fit(
    ratings: DataFrame,
    settings: AlsSettings = AlsSettings(),
    start: DataFrame | None = None,
    save: Saver | None = _checkpoint_vectors,
    save_every: int | None = None,
) -> FactorModel:
    """Train on all valid ratings, even those outside the rating scale. Both factor tables include ``n_ratings``.

    Item factors are initialized randomly, and vectors are floats unless a rating exceeds ``MAX_FLOAT_RATING``. Pass
    ``start(item_id, features)`` to warm-start, with missing items initialized to zero; training is then deterministic
    and vectors are doubles. ``save`` is called after the last iteration and every ``save_every`` iterations.

    Use ``save=None`` to avoid materializing a model that is read only once. The intermediate training tables are then
    kept until the application ends, and each read may recompute the user factors from them, with identical results.
    """
    with ScratchSpace(ratings.sparkSession, "als") as scratch:
        trainer = _init_training(ratings, settings, start, scratch)
        for iteration in range(1, settings.max_iter + 1):
            trainer.iterate()
            if iteration == settings.max_iter or (
                save_every and iteration % save_every == 0
            ):
                vectors = trainer.vectors().drop("run")
                vectors = save(vectors, iteration) if save else vectors
        if not save:
            scratch.keep()
    return FactorModel.from_vectors(vectors, settings)


def passes(
    ratings: DataFrame,
    runs: Sequence[TrainingRun],
    scratch: ScratchSpace,
    start: DataFrame | None = None,
) -> Iterator[tuple[list[int], AlsTrainer]]:
    """Preprocess ``ratings(user_id, item_id, rating, part)`` once and batch the runs into groups that train together.

    Yields each group's indices into ``runs`` and its trainer. Runs in a group have the same ``max_iter``. Finish using
    each trainer before advancing to the next.
    """
    ratings = filter_valid_ratings(ratings)
    (implicit,) = {run.settings.implicit_confidence is not None for run in runs}
    item_bytes = [8 * run.settings.rank + ITEM_OVERHEAD_BYTES for run in runs]
    max_items = MAX_ITEM_BYTES // max(item_bytes)
    max_abs_expr = expr("double(max(abs(rating))) AS largest")
    items = ratings.groupBy(col("item_id").cast("bigint")).agg(
        count("*").alias("n"), max_abs_expr
    )
    items = items.limit(max_items + 1).toArrow()

    def select_dtype(max_abs_rating: float | None) -> str:
        return (
            "float32"
            if start is None and (max_abs_rating or 0) <= MAX_FLOAT_RATING
            else "float64"
        )

    if len(items) > max_items:
        pairs = scratch.table(aggregate_pairs(ratings, implicit))
        precision = select_dtype(pairs.agg(max_abs_expr).first()[0])
        yield from (
            ([i], JoinAlsTrainer(pairs, run, start, precision, scratch))
            for i, run in enumerate(runs)
        )
        return

    n_ratings = pc.sum(items["n"]).as_py() or 0
    n_cores = core_count(ratings.sparkSession)
    cpu_load = (
        min(Fraction(n_ratings, PASS_RATINGS_PER_CORE), Fraction(CORES_PER_RUN))
        / n_cores
    )
    groups = _group_runs(
        runs, [max(len(items) * size / MAX_ITEM_BYTES, cpu_load) for size in item_bytes]
    )
    item_ids, precision = arrays.numbers(items["item_id"]), select_dtype(
        pc.max(items["largest"]).as_py()
    )
    pairs = to_unaggregated_pairs(ratings, implicit)
    matrix = BlockedMatrix(
        pairs, item_ids, n_ratings, max(map(len, groups)), scratch, count_once=implicit
    )
    if matrix.n_blocks == 1 and start is None:
        # These runs are evaluated without a broadcast, so any number of them can share a pass.
        groups = _group_runs(runs, [0] * len(runs))
    for group in groups:
        yield group, BlockedAlsTrainer(
            matrix, [runs[i] for i in group], start, precision
        )


def fold_in(
    ratings: DataFrame,
    fixed_factors: DataFrame,
    side: str,
    reg_param: float = AlsSettings.reg_param,
) -> DataFrame:
    """Solve one ``side`` against the other side's ``fixed_factors``, returning its id, ``n_ratings`` and ``features``.

    Ratings with no matching vector in ``fixed_factors`` are ignored.
    """
    join_key = f"{OTHER_SIDE[side]}_id"
    return solve_ridge_per_key(
        filter_valid_ratings(ratings).join(
            pack_features(fixed_factors, join_key), join_key
        ),
        [f"{side}_id"],
        reg_param,
    )


def learning_curve(
    ratings: DataFrame,
    settings: AlsSettings,
    start: DataFrame | None = None,
    min_gain: float = 1e-4,
) -> DataFrame:
    """Return ``(iteration, loss, rmse, converged)`` for each training iteration.

    Training stops when the relative loss improvement is at most ``min_gain``, or after ``settings.max_iter``
    iterations. ``loss`` and ``rmse`` are averaged over the training ratings.
    """
    curve, converged = [], False
    with ScratchSpace(ratings.sparkSession, "als") as scratch:
        trainer = _init_training(ratings, settings, start, scratch)
        while not converged and len(curve) < settings.max_iter:
            mse, squared_norms = trainer.iterate_and_measure()
            if mse is None:
                break
            loss = mse + settings.reg_param * squared_norms
            converged = bool(curve) and loss >= (1 - min_gain) * curve[-1][1]
            curve.append((len(curve) + 1, loss, mse**0.5, converged))
    return create_local_dataframe(
        ratings.sparkSession,
        curve,
        "iteration int, loss double, rmse double, converged boolean",
    )


def _init_training(
    ratings: DataFrame,
    settings: AlsSettings,
    start: DataFrame | None,
    scratch: ScratchSpace,
) -> AlsTrainer:
    ((_, trainer),) = passes(
        ratings.withColumn("part", lit(0)), [TrainingRun(settings)], scratch, start
    )
    return trainer


def _group_runs(
    runs: Sequence[TrainingRun], loads: Sequence[float | Fraction]
) -> list[list[int]]:
    """Group run indices by ``max_iter``, capping each group's total load at 1 unless it holds a single run."""
    groups = []
    for run_idx in sorted(range(len(runs)), key=lambda i: runs[i].settings.max_iter):
        same_max_iter = (
            groups
            and runs[groups[-1][0]].settings.max_iter == runs[run_idx].settings.max_iter
        )
        if not same_max_iter or sum(loads[i] for i in [*groups[-1], run_idx]) > 1:
            groups.append([])
        groups[-1].append(run_idx)
    return groups
