"""Helpers for building small synthetic test corpora from random syllables."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = {
    "north": "sk tr ok ul br um dr ag".split(),
    "south": "la mi né ra so té vi ña".split(),
    "east": "жи ко да ры ну пе мо ша".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "...",
    "x",
    "İ ß 漢字 🙂   \x00",
    "long " * 300_000,
    "y" * 70_000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score label size draw key row item class copies target matches sentences bucket offset"
    " fingerprint lang_pred n_words _salt _slice"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate random text with sentences averaging eight words."""
    words, is_sentence_start = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        word = word.capitalize() if is_sentence_start else word
        is_sentence_start = rng.random() < 0.125
        words.append(word + "." * is_sentence_start)
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id`` and ``text`` columns."""
    return create_df(spark, list(rows), "doc_id bigint, text string").repartition(3)


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows with edge-case texts, a duplicated row and a row with a null id."""
    duplicate_row = (first_id - 1, "Skok ulbr umdr.")
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (None, "Drag trok."),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def brute_force_components(ids: list, edges: Iterable[tuple[int, int]]) -> list[tuple]:
    """For each row, return the minimum id in its connected component and the row's degree."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for left, right in edges:
        degrees[left] += 1
        degrees[right] += 1
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    min_ids = (
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    )
    return list(zip(min_ids, degrees))
