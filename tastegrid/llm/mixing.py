"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

At a sampling rate of 1.4, each document in a source gets one copy, plus a second with probability 0.4. Independent
Bernoulli sampling would miss the target depending on which long documents are selected. Instead, two undecided
documents exchange probability mass, preserving their expected word count, until one is rounded up or down. The other
is then paired with the next document. Inclusion probabilities are preserved exactly, and each source deviates from
its target by less than the size of its last undecided document.

Only built-in Spark functions are used, and all randomness is hash-based, so reruns and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tastegrid.llm.documents import (
    WORD_PATTERN,
    broadcast_if_small,
    null_safe_join,
    select_texts,
)
from tastegrid.llm.expressions import deterministic_uniform
from tastegrid.operators.relational import with_global_row_number
from tastegrid.sources.workspace import ScratchSpace, checkpoint_table

# Approximate number of undecided documents per node of the reduction tree.
FAN_IN = 128

UNIT_KEY = ("source", "doc_id")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources in code-point order, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    numbered = with_global_row_number(sources, [asc_nulls_last("source")], "number")
    weights = lit([float(weight) for weight in cycle])
    return numbered.select(
        "source",
        weights[((col("number") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies)`` for every row of ``docs``, with sizes in words.

    A budget of ``share`` times the total word count is allocated according to ``weights(source, weight)``. Each
    target is capped at ``max_copies`` times the source size, and the excess is redistributed to the other sources by
    weight. Sources without a positive weight get no allocation.

    Null is treated as a regular source. Null or empty texts have size 0 and get no copies; long texts are counted in
    full. Rows with the same source and id, including nulls, are sampled as a unit and get the same number of copies.
    Ties on size are broken by id. Other columns are ignored, and empty input returns an empty plan.
    """
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("size")
    with ScratchSpace(docs.sparkSession, "mix") as scratch:
        rows = scratch.table(
            select_texts(docs, col("source").cast("string")).select(
                *UNIT_KEY, word_count
            )
        )
        sources = rows.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
        )
        weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = null_safe_join(sources, weights, ["source"], "left")
        sources = scratch.table(
            sources.withColumn("weight", greatest("weight", lit(0.0)))
        )
        rows = null_safe_join(
            rows, _with_targets(sources, share, max_copies), ["source"]
        )
        rows = rows.withColumn("rate", expr("IF(size > 0, target / source_size, 0D)"))

        mass = F.sum(col("size") * (col("rate") % 1)).alias("mass")
        units = (
            rows.groupBy(*UNIT_KEY, "n_rows")
            .agg(F.sum("size").alias("size"), mass)
            .filter("mass > 0")
        )
        rounded_up = _select_units_to_round_up(
            units, sources.agg(F.max("n_rows")).first()[0] or 0, seed, scratch
        )
        flagged = null_safe_join(
            rows, rounded_up.withColumn("won", lit(True)), UNIT_KEY, "left"
        )
        copies = expr("int(floor(rate)) + IF(won AND size > 0, 1, 0) AS copies")
        return checkpoint_table(
            flagged.select("doc_id", "source", "size", "source_size", "target", copies),
            "mix-plan",
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count in ``plan``, preserving all columns."""
    selected = plan.filter("copies > 0").selectExpr(
        "doc_id AS taken_id", "xxhash64(source) AS source_hash", "copies"
    )
    selected = broadcast_if_small(checkpoint_table(selected.distinct(), "mix-copies"))
    same_source = xxhash64(docs["source"].cast("string")) == selected["source_hash"]
    non_blank = docs.filter(docs["text"].cast("string").rlike(WORD_PATTERN))
    joined = non_blank.join(
        selected, docs["doc_id"].eqNullSafe(selected["taken_id"]) & same_source
    )
    return joined.select(inline(array_repeat(struct(docs["*"]), selected["copies"])))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    Increases the words per unit of weight until no more sources reach their cap. Each iteration runs one aggregation.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _select_units_to_round_up(
    units: DataFrame, max_source_rows: int, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Select the ``(source, doc_id)`` units that get an extra copy, each with probability ``mass / size``.

    Each tree level hash-partitions a source's undecided units into nodes, and each node passes one to the next level.
    """
    selected_dfs = []
    for level in count(1):
        salt = lit(f"{seed}/{level}")
        node = pmod(
            xxhash64(lit("node"), salt, "doc_id"), ceil(col("n_rows") / FAN_IN**level)
        )
        # Process long documents first so that the last undecided one tends to be short.
        members = sort_array(collect_list(struct("size", "doc_id", "mass")), asc=False)
        nodes = units.groupBy("source", "n_rows", node.alias("node")).agg(
            members.alias("members")
        )
        nodes = scratch.table(
            nodes.select(
                "source",
                "n_rows",
                _pivotal_sample(col("members"), salt).alias("outcome"),
            )
        )
        selected_dfs.append(
            nodes.select("source", explode("outcome.won").alias("doc_id"))
        )
        units = nodes.select("source", "n_rows", "outcome.held.*")
        if max_source_rows <= FAN_IN**level:
            break
    final_df = units.filter(
        deterministic_uniform(lit(f"{seed}/last"), "source", "doc_id") * col("size")
        < col("mass")
    )
    return reduce(DataFrame.union, selected_dfs, final_df.select(*UNIT_KEY))


def _pivotal_sample(members: Column, salt: Column) -> Column:
    """Run pivotal sampling and return ``struct(held, won)``: the last undecided member and the ids rounded up."""

    def pivot_step(acc: Column, candidate: Column) -> Column:
        pivot = acc["held"]
        mass = acc["held"]["mass"] + candidate["mass"]

        def build_state(
            undecided: Column, residual: Column, selected_ids: Column
        ) -> Column:
            unit = struct(
                *(undecided[name].alias(name) for name in ("size", "doc_id")),
                residual.alias("mass"),
            )
            return struct(unit.alias("held"), selected_ids.alias("won"))

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            rounded_up = build_state(
                donor,
                mass - recipient["size"],
                array_append(acc["won"], recipient["doc_id"]),
            )
            return when(mass >= recipient["size"], rounded_up).otherwise(
                build_state(recipient, mass, acc["won"])
            )

        # The pivot gets its minimum or maximum feasible mass, with probabilities that preserve its expected mass.
        lower = greatest(mass - candidate["size"], lit(0.0))
        upper = least(mass, pivot["size"])
        pivot_gains = (
            deterministic_uniform(lit("duel"), salt, candidate["doc_id"])
            * (upper - lower)
            < pivot["mass"] - lower
        )
        return when(pivot_gains, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    initial_state = struct(
        members[0].alias("held"), array().cast("array<bigint>").alias("won")
    )
    return aggregate(F.slice(members, 2, size(members)), initial_state, pivot_step)
