"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastegrid.sources.tables import create_local_dataframe

SYLLABLES = "ka lo mi ne su ra ti vo be da".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_hash size words score spans signature node root name start count copies label weight lang_pred n_tokens "
    "tokens listed_id listed_hash taken_id right_doc_id row class_id statistics draw place number file"
).split()


def generate_text(
    seed: object, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate ``n_words`` words of seeded random text, with a few sentences per line."""
    rng, words = Random(str(seed)), []
    while len(words) < n_words:
        sentence = [
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(rng.randint(4, 14))
        ]
        words += [
            sentence[0].title(),
            *sentence[1:-1],
            sentence[-1] + rng.choice([".", ".", ".\n"]),
        ]
    return " ".join(words[:n_words])


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, extreme ids, duplicate rows and ids, and special characters."""
    return [
        (-(2**63), None),
        (-7, ""),
        (-6, " \t\n\x0b\x0c\r"),
        (-5, "x"),
        (-4, "Ünï cödé 漢字かな 🙂🙂 nul\x00byte no break İSTANBUL ΣΟΦΟΣ"),
        (-3, generate_text("repeated", 60)),
        (-3, generate_text("repeated", 60)),
        (-2, generate_text("one id", 40)),
        (-2, generate_text("two texts", 40)),
        (-1, "y" * 50_000),
        (None, generate_text("no id", 50)),
        (None, None),
        (2**63 - 1, generate_text("long", 100_000)),
    ]


def table(
    spark: SparkSession, rows: Iterable[Sequence[object]], extra_schema: str = ""
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame plus ``extra_schema``, adding dummy columns to expose name collisions."""
    docs = create_local_dataframe(
        spark,
        rows,
        "doc_id bigint, text string" + (extra_schema and f", {extra_schema}"),
    )
    return docs.repartition(3).withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMN_NAMES}
    )


def sort_rows(rows: DataFrame | Iterable[Sequence[object]]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
