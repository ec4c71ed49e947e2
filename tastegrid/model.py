"""A matrix factorization model, stored as user and item factor tables, that scores user-item pairs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from tastegrid.columns import SIDES
from tastegrid.functions.vectors import dot

# Size limit for broadcasting item factors during prediction: 100,000 double-precision vectors at rank 75.
MAX_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. The defaults were selected by cross-validation on movie ratings.

    If ``implicit_confidence`` is set, rating values are ignored: every rated pair is a positive example with that
    much extra weight, and every other pair is a negative example with weight 1.
    """

    rank: int = 75
    max_iter: int = 10
    reg_param: float = 0.1
    nonnegative: bool = False
    implicit_confidence: float | None = None
    seed: int = 42

    def __post_init__(self):
        if self.rank < 1 or self.max_iter < 1 or not self.reg_param > 0:
            raise ValueError(f"rank, max_iter and reg_param must be positive: {self}")
        if self.implicit_confidence is not None and (
            self.nonnegative or not self.implicit_confidence > 0
        ):
            raise ValueError(
                f"implicit_confidence must be positive and excludes nonnegative: {self}"
            )


@dataclass(frozen=True)
class FactorModel:
    """Factor tables ``users(user_id, features)`` and ``items(item_id, features)``, with one row per id.

    The tables may come from training or an external source, and may have additional columns.
    """

    users: DataFrame
    items: DataFrame
    settings: AlsSettings | None = None

    @classmethod
    def from_vectors(
        cls, vectors: DataFrame, settings: AlsSettings | None = None
    ) -> FactorModel:
        """Build a model by splitting a ``(side, id, ...)`` table into user and item factors."""
        users, items = (
            vectors.filter(f"side = '{side}'")
            .drop("side")
            .withColumnRenamed("id", f"{side}_id")
            for side in SIDES
        )
        return cls(users, items, settings)

    def side(self, side: str) -> DataFrame:
        """Return the factor table for ``'user'`` or ``'item'``."""
        return {"user": self.users, "item": self.items}[side]

    def vectors(self) -> DataFrame:
        """Union the user and item factors into one ``(side, id, ...)`` table."""
        users, items = (
            self.side(side)
            .withColumnRenamed(f"{side}_id", "id")
            .select(lit(side).alias("side"), "*")
            for side in SIDES
        )
        return users.unionByName(items)

    @cached_property
    def rank(self) -> int | None:
        """The number of latent factors, or None for an empty model without settings."""
        if self.settings:
            return self.settings.rank
        first_row = self.items.selectExpr("size(features)").first()
        return first_row[0] if first_row else None

    def for_users(self, df: DataFrame) -> FactorModel:
        """Return the model restricted to the users in ``df``, so that an outer join does not shuffle the rest."""
        return replace(
            self,
            users=self.users.join(
                df.select("user_id").distinct(), "user_id", "left_semi"
            ),
        )

    def broadcasting_items(self) -> FactorModel:
        """Count the items and return the model with a broadcast hint on them if they fit in ``MAX_BROADCAST_BYTES``.

        Without the hint, :meth:`predict` shuffles a user vector with every row once the items exceed Spark's low
        auto-broadcast threshold.
        """
        n_bytes = self.items.count() * (8 * (self.rank or 0) + ROW_OVERHEAD_BYTES)
        return (
            replace(self, items=broadcast(self.items))
            if n_bytes <= MAX_BROADCAST_BYTES
            else self
        )

    def predict(self, pairs: DataFrame, keep_unscored: bool = False) -> DataFrame:
        """Add the unclipped ``prediction`` to each row that has a ``user_id`` and an ``item_id``.

        Rows with an unknown user or item are dropped, or get a null prediction if ``keep_unscored`` is set.
        Each row is scored once, so duplicate pairs do not cause join fan-out.
        """
        how = "left" if keep_unscored else "inner"
        return (
            pairs.join(
                self.users.selectExpr("user_id", "features AS user_features"),
                "user_id",
                how,
            )
            .join(
                self.items.selectExpr("item_id", "features AS item_features"),
                "item_id",
                how,
            )
            .select(
                *pairs.columns,
                dot("user_features", "item_features", self.rank).alias("prediction"),
            )
        )
