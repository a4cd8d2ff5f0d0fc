"""Column expressions and transformations shared by the document operators."""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.scratch import materialize

WHITESPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(column, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, WHITESPACE), "")


def has_word(text: Column) -> Column:
    """Check for anything other than ASCII whitespace, with a fast path on the first character."""
    return (text >= "!") | text.rlike(WORD_CHARACTER)


def document_key() -> Column:
    """Build a document key that handles null or duplicate `doc_id`s. Sorts by ID, nulls last."""
    is_null_id = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(is_null_id, "doc_id", F.xxhash64("text").alias("text_hash"))


def nested_literal(value: list, schema_ddl: str) -> Column:
    """Build a nested literal, sending it to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), schema_ddl)


def apply_with_isolated_columns(
    df: DataFrame,
    input_cols: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
    output_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply `transform` without its temporary columns colliding with the caller's columns.

    `input_cols` keep their names; other columns pass through under temporary aliases. The result
    has the columns of `df` followed by `output_cols`, which replace any columns of the same name.
    """
    aliases = [
        name if name in input_cols else f"carried_{i}"
        for i, name in enumerate(df.columns)
    ]
    restored_cols = (
        F.col(alias).alias(name)
        for alias, name in zip(aliases, df.columns, strict=True)
        if name.lower() not in output_cols
    )
    return transform(df.toDF(*aliases)).select(*restored_cols, *output_cols)


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch storage and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def sample_labelled_documents(
    docs_df: DataFrame, label_dfs: Sequence[DataFrame], limit: int
) -> DataFrame:
    """Sample up to `limit` rows from each of `label_dfs` and join them to their documents.

    Rows are sampled by `doc_id` hash. The bounded sample is broadcast to avoid shuffling the text.
    """
    sample_df, *other_dfs = (
        df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for df in label_dfs
    )
    for df in other_dfs:
        sample_df = sample_df.unionByName(df)
    return docs_df.join(F.broadcast(sample_df), "doc_id")
