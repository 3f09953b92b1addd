"""Helpers for building and checking small test corpora. All generated text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """
    block component copies count density digest draw head host ids key locator marks n_links node order
    piece place plan region row row_key rule score serial shard size slot spans toxic vector a.b""".split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return make_text_df(spark, list(enumerate(texts)))


def make_text_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return make_df(spark, rows, "doc_id bigint, text string").repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def random_words(rng: random.Random, n: int) -> list[str]:
    """Generate ``n`` random words with a low probability of duplicates."""
    return [
        "".join(rng.choices("abcdefghkmnoprstuéß", k=rng.randint(2, 9)))
        for _ in range(n)
    ]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random substitutions."""
    words = list(words)
    for replacement in random_words(rng, n_edits):
        words[rng.randrange(len(words))] = replacement
    return words


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node in ``range(n_nodes)`` with the smallest node ID in its connected component."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, map(int, edge)))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan sends rows to Python workers."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
