"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.operators.bounded import create_small_dataframe

# Column names the operators use internally, and names that need quoting.
COLLIDING_COLUMN_NAMES = (
    "row key node place content copies spans value dropped line shape leaf prints draw weight digest smallest a.b"
).split()
EDGE_CASE_TEXTS = (None, "", " \t\r\n", "x", "\0", "é́😀 \U0010ffff", "two\twords")

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñé öß".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random sentences of short, common words and longer, rarer ones."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 11]).capitalize() + "." for i in range(0, n_words, 11)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    return create_small_dataframe(spark, rows, schema).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of `COLLIDING_COLUMN_NAMES`, with its name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))


def assert_colliding_columns_preserved(
    rows: list[dict], but: Iterable[str] = ()
) -> None:
    """Assert that the columns added by `with_colliding_columns` are unchanged, ignoring those in ``but``."""
    assert all(
        row[name] == name
        for row in rows
        for name in set(COLLIDING_COLUMN_NAMES) - set(but)
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def least(values: Iterable[int | None]) -> int | None:
    """Return the smallest non-null value, or None if there is none."""
    return min((value for value in values if value is not None), default=None)
