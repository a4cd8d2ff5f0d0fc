"""Synthetic texts and documents for the text operator tests."""

import random
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "It's  two\n\n lines' worth,    isn't it? ",
    "ÉΣ é 🎬🎬 漢字かな İ \x00 \x1c\x85 end",
    "a <|endoftext|> b<|startoftext|>  <|endoftext|>\n",
    "x" * 5_000,
]

# Names of the operators' internal columns, plus one name that needs quoting.
CLASHING_COLUMNS = (
    "key words lines rate bucket record rank no block length copies document features"
    " carried_0 nearest row_no first_lines copy_no identity Kept a.b"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ce di fo gu ha je ki lo mu"
) -> str:
    """Generate synthetic words, drawing about a third from a small set of common words."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        (
            rng.choice(syllable_pool[:5])
            if rng.random() < 0.33
            else "".join(rng.choices(syllable_pool, k=4))
        )
        for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with only `doc_id` (starting at 0) and `text` populated."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add any missing `CLASHING_COLUMNS`, each with its own name as its value."""
    extra_columns = (
        F.lit(name).alias(name) for name in CLASHING_COLUMNS if name not in df.columns
    )
    return df.select("*", *extra_columns)


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> list:
    """Assert that the schema and clashing column values are unchanged, and return the rows."""
    rows = result_df.collect()
    assert result_df.dtypes == input_df.dtypes
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return rows


def brute_force_components(
    nodes: Sequence[int], are_linked: Callable[[int, int], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    labels = {node: node for node in nodes}
    for i, left in enumerate(nodes):
        for right in nodes[:i]:
            if labels[left] != labels[right] and are_linked(left, right):
                min_label, max_label = sorted((labels[left], labels[right]))
                labels = {
                    node: min_label if label == max_label else label
                    for node, label in labels.items()
                }
    return labels
