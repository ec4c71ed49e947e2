"""Alternating least squares for a catalogue whose vectors are small enough to broadcast.

Ratings are partitioned by user into blocks, written once, and never reshuffled. In each iteration, a task solves the
users in its blocks against the broadcast item vectors and accumulates each item's normal equations. Only these partial
sums are shuffled, once per core, so the shuffle size is bounded by the catalogue regardless of the rating count. Solved
items are collected and rebroadcast. Nothing is checkpointed, and a lost executor costs part of one iteration.

There are no hot keys: a user has at most one pair per item and part, and an item costs the same in every block.
Any number of runs, with different settings and on different parts of the ratings, read the same blocks.
Evaluation-only runs whose ratings fit in one block need no data exchange, so each executes entirely within one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, reduce
from itertools import chain, groupby, pairwise, product
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tastegrid.kernels import arrays, ridge
from tastegrid.kernels.blocks import BLOCK_TYPES, Block, KeyedEquations, random_vectors
from tastegrid.kernels.sums import (
    EquationAccumulator,
    QuantizationHints,
    KeyedGrams,
    gram_steps,
    principal_axes,
)
from tastegrid.model import AlsSettings
from tastegrid.operators.alternation import (
    FEATURE_TYPES,
    TrainingRun,
    compute_background_stats,
    solve_side,
    solve_side_from_grams,
)
from tastegrid.operators.relational import int_array_literal
from tastegrid.session import core_count
from tastegrid.sources.workspace import (
    LARGE_ROW_OPTIONS,
    ScratchSpace,
    collect_and_release,
)

# In the worst case of one user per pair, a block's vectors take 300 MB at rank 75.
PAIRS_PER_BLOCK = 1_000_000

# When accumulating sums, solve a block in slices of this many pairs, as solving takes many times the pairs' memory.
PAIRS_PER_SLICE = 250_000

# Minimum number of ratings that justifies a separate task.
MIN_RATINGS_PER_TASK = 10_000

# Processing time per rating is roughly proportional to the rank plus this overhead.
RANK_OVERHEAD = 15

# Size of each chunk of pairs that a task partitions into blocks.
REPARTITION_BYTES = 16 << 20

# Maximum size of the sums for one catalogue section; each section is shuffled as one row.
SECTION_BYTES = 32 << 20

# Below this rating count the sums are already small, so skip quantization hints and keep the precision.
MIN_FORECAST_RATINGS = 250_000

BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in Block._fields)
EQUATIONS_SCHEMA = "task int, run int, section int, equations array<binary>, background binary, losses binary"
SOLVED_SCHEMA = (
    "run int, places binary, n_ratings binary, vectors binary, losses binary"
)
TEST_PREDICTIONS_SCHEMA = (
    "run int, n_ratings bigint, rating double, spread double, prediction double"
)


class ItemFactors(NamedTuple):
    """Item factors for one run, indexed by catalogue position. Items without ratings are not part of the model."""

    vectors: np.ndarray
    n_ratings: np.ndarray

    @classmethod
    def starting_at(cls, vectors: np.ndarray, dtype: str) -> ItemFactors:
        return cls(vectors.astype(dtype), np.ones(len(vectors)))

    def background(self) -> np.ndarray:
        return compute_background_stats(self.vectors[self.n_ratings > 0])


class UserFactors(NamedTuple):
    """User factors of one block for the run at index ``run``; ``learnt`` holds the run's training pairs."""

    run: int
    block: Block
    learnt: Block
    ids: np.ndarray
    n_ratings: np.ndarray
    vectors: np.ndarray

    def losses(self) -> np.ndarray:
        """Return the loss terms missing from the item equations: duplicate-pair spread and squared user norms."""
        return np.array(
            [
                self.learnt.spread.sum(),
                _weighted_squared_norm_sum(self.vectors, self.n_ratings),
            ]
        )


class BlockedMatrix:
    """A table of rating blocks and the ``catalog`` of item ids, ordered by hash to spread popular items evenly.

    Duplicate ``pairs`` are merged before and after the single shuffle. With ``count_once``, they count as one rating.
    """

    def __init__(
        self,
        pairs: DataFrame,
        item_ids: np.ndarray,
        n_ratings: int,
        n_runs: int,
        scratch: ScratchSpace,
        count_once: bool = False,
    ):
        self.catalog = catalog = item_ids[np.argsort(arrays.hash_int64(item_ids))]
        self.spark = pairs.sparkSession
        self.n_ratings = n_ratings
        blocks_per_wave = ceil(self.busy_cores(n_runs) / n_runs)
        self.n_blocks = blocks_per_wave * max(
            1, ceil(n_ratings / PAIRS_PER_BLOCK / blocks_per_wave)
        )

        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in arrays.iter_chunks(batches, REPARTITION_BYTES):
                chunk = chunk.append_column(
                    "item", pc.index_in(chunk["item_id"], pa.array(catalog))
                )
                for rows in arrays.split_runs(chunk.sort_by("block"), ["block"]):
                    fragment = Block(
                        *(arrays.numbers(rows[name]) for name in Block._fields)
                    ).merged()
                    yield pa.record_batch(
                        {"block": arrays.numbers(rows["block"][:1])}
                        | _serialize_block(fragment)
                    )

        def merge_fragments(fragments: pa.Table) -> pa.Table:
            columns = (
                arrays.unpack(fragments[name], dtype)[0]
                for name, dtype in BLOCK_TYPES._asdict().items()
            )
            block = Block(*columns).merged()
            return pa.table(
                _serialize_block(
                    block._replace(n_ratings=np.ones_like(block.n_ratings))
                    if count_once
                    else block
                )
            )

        assigned = pairs.withColumn(
            "block", expr(f"int(pmod(xxhash64(user_id), {self.n_blocks}))")
        )
        fragments_df = assigned.mapInArrow(
            split_into_blocks, f"block int, {BLOCK_SCHEMA}"
        )
        blocks = (
            fragments_df.repartitionById(self.n_blocks, "block")
            .groupBy("block")
            .applyInArrow(merge_fragments, BLOCK_SCHEMA)
        )
        self.blocks = scratch.table(blocks, LARGE_ROW_OPTIONS)

    def busy_cores(self, n_runs: int) -> int:
        """Return the number of concurrent tasks that ``n_runs`` runs can use."""
        return min(
            core_count(self.spark), 1 + n_runs * self.n_ratings // MIN_RATINGS_PER_TASK
        )

    def work(self, runs: Sequence[TrainingRun]) -> DataFrame:
        """Return the blocks with the indices of their assigned ``runs``, in about one partition per core.

        A task handles either several runs on one block or one run on several blocks, so it aggregates one run at a time.
        """
        n_tasks = self.busy_cores(len(runs))
        if self.n_blocks <= n_tasks:
            n_groups = min(len(runs), ceil(n_tasks / self.n_blocks))
            by_cost = sorted(
                range(len(runs)), key=lambda run_index: -runs[run_index].settings.rank
            )
            assignments = [
                (self.blocks, by_cost[group::n_groups]) for group in range(n_groups)
            ]
        else:
            files = sorted(path.rpartition("/")[2] for path in self.blocks.inputFiles())
            # Spark would fuse a union of only single-partition inputs into one task; the empty scan prevents that.
            assignments = [(self._stored_in([""]), [0])]
            for run_index, n_slices in enumerate(
                np.minimum(self._tasks_per_run(runs, n_tasks), len(files))
            ):
                assignments += [
                    (self._stored_in(files[n::n_slices]).coalesce(1), [run_index])
                    for n in range(n_slices)
                ]
        return reduce(
            DataFrame.union,
            (
                blocks.withColumn("runs", int_array_literal(indices))
                for blocks, indices in assignments
            ),
        )

    def _tasks_per_run(self, runs: Sequence[TrainingRun], n_tasks: int) -> np.ndarray:
        """Allocate tasks to runs to minimize the maximum load per task."""
        if len(runs) == 1:
            return np.array([n_tasks])
        sizes = np.array(
            [sum(self._part_sizes.get(part, 0) for part in run.parts) for run in runs]
        )
        costs = sizes * [run.settings.rank + RANK_OVERHEAD for run in runs]
        counts = np.ones(len(runs), int)
        for _ in range(n_tasks - len(runs)):
            counts[np.argmax(costs / counts)] += 1
        return counts

    @cached_property
    def _part_sizes(self) -> dict[int, int]:
        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts, _ = arrays.unpack(batch["part"], BLOCK_TYPES.part)
                yield pa.record_batch(
                    list(np.unique(parts, return_counts=True)), ["part", "n"]
                )

        counts = self.blocks.select("part").mapInArrow(
            count_pairs, "part int, n bigint"
        )
        return dict(counts.groupBy("part").sum("n").collect())

    def _stored_in(self, files: list[str]) -> DataFrame:
        return self.blocks.filter(col("_metadata.file_name").isin(files))


class BlockedAlsTrainer:
    """Trains a set of runs on a :class:`BlockedMatrix`. The caller must check that the item vectors fit in a broadcast."""

    def __init__(
        self,
        matrix: BlockedMatrix,
        runs: Sequence[TrainingRun],
        start: DataFrame | None,
        dtype: str,
    ):
        self._matrix = matrix
        self._runs = list(runs)
        self._dtype = dtype
        self._work = matrix.work(runs)
        self._given = start
        # The item factors held fixed while solving the users in the latest iteration.
        self._fixed: Broadcast | None = None
        self._previous: list[ItemFactors] = []

    @cached_property
    def _items(self) -> list[ItemFactors]:
        """The initial item factors for each run, replaced on every iteration."""
        return [
            ItemFactors.starting_at(self._start(run, self._given), self._dtype)
            for run in self._runs
        ]

    def iterate(self) -> None:
        self._iterate(measure=False)

    def iterate_and_measure(self) -> tuple[float | None, float | None]:
        losses = self._iterate(measure=True)
        n_ratings = sum(items.n_ratings.sum() for items in self._items)
        return tuple((losses / n_ratings).tolist()) if n_ratings else (None, None)

    def _iterate(self, measure: bool) -> np.ndarray:
        """Run one iteration. With ``measure``, return the summed squared errors and norms, a by-product of the item solve."""
        if self._fixed:
            self._fixed.destroy()
        self._fixed, dtype = self._broadcast_latest(), self._dtype
        solved = (
            self._items_from_sums(measure)
            if self._matrix.n_blocks > 1
            else self._items_in_place(measure)
        )

        losses = np.zeros(2)
        self._previous = (
            self._items if self._matrix.n_ratings >= MIN_FORECAST_RATINGS else []
        )
        self._items = [
            ItemFactors(
                np.zeros_like(old.vectors), np.zeros(len(old.vectors), np.int64)
            )
            for old in self._items
        ]
        for row in collect_and_release(solved).to_pylist():
            items = self._items[row["run"]]
            item_indices = np.frombuffer(row["places"], np.int64)
            items.vectors[item_indices] = np.frombuffer(row["vectors"], dtype).reshape(
                -1, items.vectors.shape[1]
            )
            items.n_ratings[item_indices] = np.frombuffer(row["n_ratings"], np.int64)
            losses += np.frombuffer(row["losses"])
        return losses

    def vectors(self) -> DataFrame:
        def to_columns(
            run: int, ids: np.ndarray, n_ratings: np.ndarray, vectors: np.ndarray
        ) -> dict:
            keys = {"run": np.full(len(ids), run, np.int32), "id": ids}
            return keys | {
                "n_ratings": n_ratings,
                "features": arrays.from_matrix(vectors),
            }

        def emit_item_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for run in (run for batch in batches for run in batch["id"].to_pylist()):
                vectors, n_ratings = latest_items.value[run]
                yield pa.record_batch(
                    to_columns(run, catalog, n_ratings, vectors)
                ).filter(n_ratings > 0)

        def with_side(df: DataFrame, side: str) -> DataFrame:
            # A literal lets Spark prune the other side of the union when only one side is read.
            return df.select(
                "run", lit(side).alias("side"), "id", "n_ratings", "features"
            )

        latest_items = self._broadcast_latest()
        catalog = self._matrix.catalog
        n_runs = len(self._runs)
        schema = f"run int, id bigint, n_ratings bigint, features {FEATURE_TYPES[self._dtype]}"
        users = self._map_users(
            lambda u: [to_columns(u.run, u.ids, u.n_ratings, u.vectors)], schema
        )
        items = self._matrix.spark.range(0, n_runs, 1, n_runs).mapInArrow(
            emit_item_rows, schema
        )
        return with_side(items, "item").union(with_side(users, "user"))

    def train_and_test(self) -> DataFrame:
        if self._matrix.n_blocks == 1 and self._given is None:
            return self._tested_in_place()
        for _ in range(self._runs[0].settings.max_iter):
            self.iterate()
        latest_items = self._broadcast_latest()
        runs = self._runs

        def score(users: UserFactors) -> Iterator[dict]:
            return _predict_test_pairs(
                users,
                ItemFactors(*latest_items.value[users.run]),
                runs[users.run].tested_part,
            )

        return self._map_users(score, TEST_PREDICTIONS_SCHEMA)

    def _tested_in_place(self) -> DataFrame:
        """Train and test each run within one task, without transferring any vectors. Requires a single block."""
        runs = self._runs
        dtype = self._dtype
        catalog = self._matrix.catalog

        def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, run_indices in _deserialize_blocks(batches):
                for run_index in run_indices:
                    settings, train_parts, test_part = runs[run_index]
                    if len((train_block := block.of_parts(train_parts)).item):
                        initial_items = ItemFactors.starting_at(
                            random_vectors(catalog, settings.rank, settings.seed), dtype
                        )
                        users, items = _train_single_block(
                            train_block, initial_items, settings
                        )
                        predictions = _predict_test_pairs(
                            UserFactors(run_index, block, train_block, *users),
                            items,
                            test_part,
                        )
                        yield from map(pa.record_batch, predictions)

        return self._work.mapInArrow(run_task, TEST_PREDICTIONS_SCHEMA)

    def _items_in_place(self, measure: bool) -> DataFrame:
        """Solve the items without aggregating or shuffling, since a single block holds every item's complete equations."""
        runs, dtype = self._runs, self._dtype

        def solve_items(users: UserFactors) -> Iterator[dict]:
            settings = runs[users.run].settings
            background = (
                compute_background_stats(users.vectors)
                if settings.implicit_confidence
                else _empty_background_stats(settings)
            )
            equations = users.learnt.item_equations(users.vectors)
            losses = users.losses() if measure else None
            yield _solved_items(
                users.run, settings, [equations], background, dtype, losses
            )

        return self._map_users(solve_items, SOLVED_SCHEMA)

    def _items_from_sums(self, measure: bool) -> DataFrame:
        """Pre-aggregate item equations in each task, then merge and solve the partial sums by catalogue section."""
        runs = self._runs
        dtype = self._dtype
        n_items = len(self._matrix.catalog)
        axes = [
            principal_axes(*items) if dtype == "float32" else None
            for items in self._items
        ]
        fixed_items = self._fixed
        steps = [
            gram_steps(
                new.vectors, old.vectors, _penalty_lower_bounds(run, new.n_ratings)
            )
            for run, new, old in zip(runs, self._items, self._previous)
        ]

        def build_quantization_hints(run: int) -> QuantizationHints | None:
            vectors, n_ratings = fixed_items.value[run]
            if confidence := runs[run].settings.implicit_confidence:
                # The Gram terms are weighted by ``confidence``, and the right-hand sides by ``1 + confidence``.
                vectors = vectors * (confidence / (1 + confidence))
            return QuantizationHints(vectors, n_ratings, steps[run]) if steps else None

        def create_accumulator(run: int) -> EquationAccumulator:
            return EquationAccumulator(
                n_items,
                runs[run].settings.rank,
                runs[run].settings.reg_param,
                dtype,
                axes[run],
            )

        n_tasks = self._matrix.busy_cores(len(runs))
        max_bytes = n_items * max(
            create_accumulator(run).key_bytes for run in range(len(runs))
        )
        tasks_per_run = ceil(n_tasks / len(runs))
        n_sections = tasks_per_run * max(
            1, ceil(max_bytes / SECTION_BYTES / tasks_per_run)
        )
        sections = list(pairwise(np.linspace(0, n_items, n_sections + 1).astype(int)))

        def aggregate_blocks(user_factors: Iterator[UserFactors]) -> Iterator[dict]:
            for run, blocks in groupby(user_factors, lambda users: users.run):
                sums = create_accumulator(run)
                background = _empty_background_stats(runs[run].settings)
                losses = np.zeros(2)
                for users in blocks:
                    sums.add(users.learnt.item_equations(users.vectors))
                    if background.size:
                        background += compute_background_stats(users.vectors)
                    if measure:
                        losses += users.losses()
                for section, packed in enumerate(
                    sums.packed_sections(sections, build_quantization_hints(run))
                ):
                    task = (run * n_sections + section) % n_tasks
                    keys = {
                        "task": np.int32([task]),
                        "run": np.int32([run]),
                        "section": np.int32([section]),
                    }
                    section_losses = np.zeros(2) if section else losses
                    totals = {
                        "background": [background.tobytes()],
                        "losses": [section_losses.tobytes()],
                    }
                    yield keys | {"equations": [packed]} | totals

        def solve_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_struct_array())
            for (run, _), section_rows in groupby(
                rows, lambda row: (row["run"].as_py(), row["section"].as_py())
            ):
                sums = create_accumulator(run)
                background = _empty_background_stats(runs[run].settings)
                losses = np.zeros(2)
                for row in section_rows:
                    sums.add_packed([value.as_buffer() for value in row["equations"]])
                    background += np.frombuffer(row["background"].as_buffer()).reshape(
                        background.shape
                    )
                    losses += np.frombuffer(row["losses"].as_buffer())
                settings = runs[run].settings
                losses = losses if measure else None
                yield pa.record_batch(
                    _solved_items(
                        run, settings, sums.problems(), background, dtype, losses
                    )
                )

        equations = self._map_tasks(aggregate_blocks, EQUATIONS_SCHEMA).repartitionById(
            n_tasks, "task"
        )
        return equations.sortWithinPartitions("run", "section").mapInArrow(
            solve_items, SOLVED_SCHEMA
        )

    def _map_users(
        self, emit: Callable[[UserFactors], Iterable[dict]], schema: str
    ) -> DataFrame:
        """Solve the user factors for every block and run, and convert them to output columns with ``emit``."""
        return self._map_tasks(
            lambda user_factors: chain.from_iterable(map(emit, user_factors)), schema
        )

    def _map_tasks(
        self, emit: Callable[[Iterator[UserFactors]], Iterator[dict]], schema: str
    ) -> DataFrame:
        """Like :meth:`_map_users`, but call ``emit`` once per task with an iterator over its blocks or block slices."""
        runs = self._runs
        fixed_items = self._fixed
        dtype = self._dtype
        is_single_block = self._matrix.n_blocks == 1

        def solve_users(batches: Iterator[pa.RecordBatch]) -> Iterator[UserFactors]:
            for full_block, run_indices in _deserialize_blocks(batches):
                for run_index, block in product(
                    run_indices,
                    (
                        [full_block]
                        if is_single_block
                        else full_block.slices(PAIRS_PER_SLICE)
                    ),
                ):
                    (settings, train_parts, _), items = runs[run_index], ItemFactors(
                        *fixed_items.value[run_index]
                    )
                    if len((train_block := block.of_parts(train_parts)).item):
                        ids, n_ratings, equations = train_block.user_equations(
                            items.vectors
                        )
                        background = (
                            items.background() if settings.implicit_confidence else None
                        )
                        vectors = solve_side(
                            settings, equations, n_ratings, background
                        ).astype(dtype)
                        yield UserFactors(
                            run_index, block, train_block, ids, n_ratings, vectors
                        )

        def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for columns in emit(solve_users(batches)):
                yield from pa.table(columns).to_batches(1 << 16)

        return self._work.mapInArrow(run_task, schema)

    def _broadcast_latest(self) -> Broadcast:
        return self._matrix.spark.sparkContext.broadcast(list(map(tuple, self._items)))

    def _start(self, run: TrainingRun, start: DataFrame | None) -> np.ndarray:
        catalog = self._matrix.catalog
        if start is None:
            return random_vectors(catalog, run.settings.rank, run.settings.seed)
        item_indices = self._matrix.spark.createDataFrame(
            pa.table({"item_id": catalog, "place": np.arange(len(catalog))})
        )
        initial_items = (
            item_indices.join(start, "item_id")
            .select(item_indices["place"], "features")
            .toArrow()
        )
        vectors = np.zeros((len(catalog), run.settings.rank))
        features = arrays.to_matrix(initial_items["features"]).reshape(
            len(initial_items), run.settings.rank
        )
        vectors[arrays.numbers(initial_items["place"])] = features
        return vectors


def _serialize_block(block: Block) -> dict:
    return {name: [column.tobytes()] for name, column in block._asdict().items()}


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Block, list[int]]]:
    """Yield each block in a task's input with the indices of its assigned runs."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        columns = (row[name].as_buffer() for name in Block._fields)
        yield Block(*map(np.frombuffer, columns, BLOCK_TYPES)), row["runs"].as_py()


def _train_single_block(
    train_block: Block, items: ItemFactors, settings: AlsSettings
) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ItemFactors]:
    """Run all iterations on a single block. Return the user ids, rating counts and vectors, and the item factors."""
    implicit = settings.implicit_confidence
    dtype = items.vectors.dtype
    ids, n_ratings, user_equations = train_block.user_equations(items.vectors)
    users = np.empty((len(ids), settings.rank), dtype)
    item_indices, item_counts, item_equations = train_block.item_equations(users)
    user_layout, item_layout = (
        list(ridge.build_layout(equations))
        for equations in (user_equations, item_equations)
    )
    catalog_counts = np.bincount(item_indices, item_counts, len(items.vectors))
    # Update both factor arrays in place, because the other side's equations reference them.
    for _ in range(settings.max_iter):
        users[:] = solve_side(
            settings,
            user_equations,
            n_ratings,
            items.background() if implicit else None,
            user_layout,
        )
        background = compute_background_stats(users) if implicit else None
        items.vectors[item_indices] = solve_side(
            settings, item_equations, item_counts, background, item_layout
        )
        items = items._replace(n_ratings=catalog_counts)
    return (ids, n_ratings, users), items


def _predict_test_pairs(
    users: UserFactors, items: ItemFactors, part: int
) -> Iterator[dict]:
    """Yield ``TEST_PREDICTIONS_SCHEMA`` columns for the block's pairs in ``part``, skipping cold-start users and items."""
    pairs = users.block.of_parts([part])
    user_indices = np.searchsorted(users.ids, pairs.user_id)
    is_known = (users.ids.take(user_indices, mode="clip") == pairs.user_id) & (
        items.n_ratings[pairs.item] > 0
    )
    for chunk in np.array_split(np.flatnonzero(is_known), 1 + len(is_known) // 8192):
        user_vectors = users.vectors[user_indices[chunk]].astype(float)
        item_vectors = items.vectors[pairs.item[chunk]].astype(float)
        yield {
            "run": np.full(len(chunk), users.run, np.int32),
            **{
                name: getattr(pairs, name)[chunk]
                for name in ("n_ratings", "rating", "spread")
            },
            "prediction": np.vecdot(user_vectors, item_vectors),
        }


def _empty_background_stats(settings: AlsSettings) -> np.ndarray:
    """Return zeroed background statistics. The array has no rows unless the feedback is implicit."""
    return np.zeros(
        (settings.rank + 1 if settings.implicit_confidence else 0, settings.rank)
    )


def _penalty_lower_bounds(run: TrainingRun, n_ratings: np.ndarray) -> np.ndarray:
    """Return a lower bound on each item's penalty, scaled like its sums. With implicit feedback, every user contributes."""
    if confidence := run.settings.implicit_confidence:
        min_users = n_ratings.max(initial=0) / max(1, len(run.parts))
        return run.settings.reg_param * (n_ratings + min_users / confidence)
    return run.settings.reg_param * n_ratings


def _weighted_squared_norm_sum(vectors: np.ndarray, n_ratings: np.ndarray) -> float:
    return n_ratings @ np.vecdot(vectors, vectors, dtype=np.float64)


def _solved_items(
    run: int,
    settings: AlsSettings,
    problems: Iterable[KeyedEquations | KeyedGrams],
    background: np.ndarray,
    dtype: str,
    losses: np.ndarray | None,
) -> dict:
    """Solve complete item equations into one ``SOLVED_SCHEMA`` row, adding the item loss terms to ``losses`` if given."""
    solved = []
    for items in problems:
        if isinstance(items, KeyedGrams):
            vectors = solve_side_from_grams(
                settings, items.grams, items.n_ratings, background
            ).astype(dtype)
        else:
            vectors = solve_side(
                settings, items.equations, items.n_ratings, background
            ).astype(dtype)
        solved.append((items.keys.astype(np.int64), items.n_ratings, vectors))
        if losses is not None:
            losses = losses + [
                items.squared_errors(vectors).sum(),
                _weighted_squared_norm_sum(vectors, items.n_ratings),
            ]
    columns = *map(np.concatenate, zip(*solved)), (
        np.zeros(2) if losses is None else losses
    )
    item_indices, n_ratings, vectors, losses = (
        [values.tobytes()] for values in columns
    )
    return {
        "run": np.int32([run]),
        "places": item_indices,
        "n_ratings": n_ratings,
        "vectors": vectors,
        "losses": losses,
    }
