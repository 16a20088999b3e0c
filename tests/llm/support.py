"""Synthetic text generators and reference implementations of logic shared by several operators."""

import random
import re
from collections import defaultdict

from runtally.frames import create_local_dataframe

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "doc",
    "line",
    "words",
    "node",
    "bucket",
    "score",
    "rank",
    "label",
    "seed",
    "removed",
)


def generate_vocabulary(size=3000, seed=0):
    """Return a sorted list of distinct synthetic words."""
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
            for _ in range(size)
        }
    )


_WORDS = generate_vocabulary()


def generate_text(seed, n_words):
    """Return a text of random synthetic words, deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(_WORDS, k=n_words))


def replace_words(text, positions, prefix="x"):
    """Replace the words at ``positions`` with out-of-vocabulary words."""
    return " ".join(
        f"{prefix}z{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def with_clashing_columns(df):
    """Add a column for every name in CLASHING_COLUMNS that the DataFrame does not already have."""
    return df.selectExpr(
        "*",
        *[
            f"'{name}' AS `{name}`"
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ],
    )


def make_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
    )


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def components(edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return component_ids
