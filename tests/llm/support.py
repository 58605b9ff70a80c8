"""Helpers for building small test corpora. All texts and names are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "sk ol th ur vik ald orn ey".split(),
    "south": "ma ri lo na ción pe ña que".split(),
    "east": "ко ра ми ст ов да ле ни".split(),
}

# Column names that the operators use internally.
CLASHING_NAMES = """
    id key row node label vector length score predicted lang_pred rejected spans fingerprint kept
    component_id text_hash size draw range start copies repeat shard slot address partition pool
    piece offset ids band block rank part index place total count document original
""".split()


def generate_text(language: str, n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra") for name in CLASHING_NAMES if name not in df.columns
    }
    return df.withColumns(extra_columns)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
