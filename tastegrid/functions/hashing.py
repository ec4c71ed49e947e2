"""Random-looking values that are functions of ids, so that a retried task or a later run gets the same ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, expr, lit, md5, substring


def pair_bucket(salt: str, buckets: int) -> Column:
    """A bucket from 0 to ``buckets - 1`` that depends on nothing but the salt and the (user, item) pair.

    MD5 is used because any other tool can compute it too, and so reproduce a split.
    """
    digest = md5(concat_ws(":", lit(salt), "user_id", "item_id"))
    return (conv(substring(digest, 1, 8), 16, 10).cast("long") % buckets).cast("int")


def draw(name: str, seed: int) -> Column:
    """A uniform number between 0 and 1 for each value of a column."""
    return expr(f"xxhash64({seed}, {name}) / pow(2, 64) + 0.5")
