"""Synthetic documents in three artificial languages, and shared helpers for the corpus tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import create_dataframe

SYLLABLES = {
    "north": "sk tr ung berg vik ø dal st or en".split(),
    "south": "la mi o ra ñe ci to be llo a".split(),
    "east": "ка ли но ва ст ми ро ж да ен".split(),
}

# Null and blank texts, null and duplicate ids, a duplicate row, and whitespace and Unicode edge cases.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "Two  WORDS"),
    (9006, "a repeated row"),
    (9006, "a repeated row"),
    (9006, "another text under a repeated id"),
    (None, "a text without an id"),
    (-7, "İSTANBUL Σοφός é   　x 🙂 日本語\0 it's\n\n<|endoftext|> ^ 12345  "),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row document node score lang_pred guess fingerprint component_id copy_no new findings rate copies words"
    " feature length piece start offset serial share spans anchor kept rank vector cell col origin text_hash"
).split()


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate a text of ``n_words`` random words in an artificial language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Sequence[Sequence], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any extra columns, and the ``CONFLICTING_COLUMN_NAMES``."""
    return with_conflicting_columns(
        create_dataframe(spark, f"doc_id long, text string{extra_columns_ddl}", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name the operators use internally, to expose name collisions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash")))


def reference_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
