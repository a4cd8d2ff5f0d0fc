"""Merge deliveries into existing tables. Records missing from a delivery are retained."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Insert the batch's rows, fully replacing any existing rows with the same key.

    Both sides must have unique keys and the same columns, including `first_seen` and `last_seen`.
    An older row never replaces a newer one, so batches can be replayed or applied out of order.
    """
    keep_old = F.col("new").isNull() | (F.col("old.last_seen") > F.col("new.last_seen"))
    first_seen = F.least("old.first_seen", "new.first_seen")
    row = (
        F.when(keep_old, F.col("old"))
        .otherwise(F.col("new"))
        .withField("first_seen", first_seen)
    )
    return (
        _outer_join_versions(existing, batch, key)
        .select(key, row.alias("row"))
        .select(key, "row.*")
    )


def get_latest_versions(df: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key, replacing `delivery` with `first_seen` and `last_seen`."""
    value_cols = [name for name in df.columns if name not in (key, "delivery")]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), "delivery").alias("row"),
        F.min("delivery").alias("first_seen"),
        F.max("delivery").alias("last_seen"),
    )
    return latest.select(key, "row.*", "first_seen", "last_seen")


def replace_children(
    existing: DataFrame, batch: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Replace all child rows of `parent_keys`, given as the child table's foreign key column.

    Deleting by parent key rather than by the batch's keys also clears parents with no children left.
    """
    retained = existing.join(parent_keys, parent_keys.columns, "left_anti")
    return retained.unionByName(batch).select(*existing.columns)


def merge_snapshot(existing: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Upsert a full snapshot and tag each row with its `change`. Both sides must have unique keys.

    A row is `inserted`, `updated`, `unchanged`, or `retained` if it is missing from the snapshot.
    """
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    merged = _outer_join_versions(existing, snapshot, key).withColumn(
        "row", F.coalesce(new, old)
    )
    return merged.select(key, "row.*", change_type.alias("change"))


def build_version_history(snapshots: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history of each key, with `valid_from`, `valid_to` and `last_seen`.

    A key has at most one row per `delivery`, which bounds the window size. A key's absence from a
    delivery neither closes nor opens a version.
    """
    value_cols = [name for name in snapshots.columns if name not in (key, "delivery")]
    by_delivery = Window.partitionBy(key).orderBy("delivery")
    row = F.struct(*value_cols)
    is_new_version = ~row.eqNullSafe(F.lag(row).over(by_delivery))
    versions = (
        snapshots.withColumn("opened", F.when(is_new_version, F.col("delivery")))
        .withColumn("valid_from", F.max("opened").over(by_delivery))
        .groupBy(key, "valid_from", *value_cols)
        .agg(F.max("delivery").alias("last_seen"))
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return versions.select(
        key, "valid_from", valid_to.alias("valid_to"), *value_cols, "last_seen"
    )


def _outer_join_versions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Full outer join on `key`, packing the non-key columns into the structs `old` and `new`."""
    row = F.struct(*(name for name in old.columns if name != key))
    return old.select(key, row.alias("old")).join(
        new.select(key, row.alias("new")), key, "full"
    )
