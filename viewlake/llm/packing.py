"""Bin-pack tokenized documents into sequences, splitting only those that exceed the capacity."""

from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.llm.configurations import Configuration, plan_sequences
from viewlake.llm.corpus import (
    nested_literal,
    null_to_empty,
    apply_with_isolated_columns,
    checkpoint_to_scratch,
)
from viewlake.llm.tokenization import ID_BYTES, SharedTokenizer

# Block size limits for ranking pieces of equal length: a row count and a fraction of all rows.
BLOCK_ROWS, BLOCK_SHARE = 100_000, 0.001

SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "first_sequence",
    "first_offset",
    "per_sequence",
)


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into `capacity`-sized pieces.

    Returns `doc_id`, the `piece` index, its `start` in the document, its `length` and its `ids`
    as little-endian 32-bit integers. The last piece may be shorter. A null or empty text yields
    one piece containing only `end_id`. Every row is treated as a separate document regardless of
    its id; other columns are ignored.
    """
    encoded = SharedTokenizer(docs.sparkSession, tokenizer_path).token_ids(
        null_to_empty("text")
    )
    doc_tokens = F.concat(encoded, F.lit(end_id.to_bytes(ID_BYTES, "little")))
    last_index = (F.length("whole") / ID_BYTES).cast("bigint") - 1
    starts = F.posexplode_outer(F.sequence(F.lit(0), last_index, F.lit(capacity)))
    ids = F.substring("whole", F.col("start") * ID_BYTES + 1, capacity * ID_BYTES)
    return (
        docs.select(F.col("doc_id").cast("bigint"), doc_tokens.alias("whole"))
        .select("*", starts.alias("piece", "start"))
        .withColumns({"length": (F.length(ids) / ID_BYTES).cast("bigint"), "ids": ids})
        .drop("whole")
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in it, both zero-based and contiguous.

    Packing uses only `length`, which must be between 1 and `capacity`. Every row is assigned,
    including duplicates, and other columns are preserved.
    """

    def assign_slots(df: DataFrame) -> DataFrame:
        # Checkpoint the row ids so they identify duplicate rows consistently across task retries.
        indexed = checkpoint_to_scratch(
            df.withColumn("row_no", F.monotonically_increasing_id())
        )
        length_counts = indexed.groupBy(F.zeroifnull("length")).count()
        histogram = dict(sorted(length_counts.collect()))
        slots = df.sparkSession.createDataFrame(
            _build_slot_table(plan_sequences(histogram, capacity))
        )
        # Safe to broadcast: the slot table's size is bounded by the capacity, not the corpus size.
        return (
            _with_rank(indexed, histogram)
            .join(F.broadcast(slots), "length")
            .withColumn("no", F.col("rank") - F.col("first_rank"))
            .filter("no >= 0 AND no < pieces")
            .withColumn("sequence_id", F.expr("first_sequence + no div per_sequence"))
            .withColumn("offset", F.expr("first_offset + no % per_sequence * length"))
        )

    return apply_with_isolated_columns(
        pieces, ("length",), assign_slots, ("sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its concatenated `ids` and ordered `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_table(plan: dict[Configuration, int]) -> pa.Table:
    """Build a lookup table of the piece rank range assigned to each configuration and length."""
    rows, first_sequence, next_rank = [], 0, Counter()
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, group in groupby(configuration):
            n_slots = len(list(group))
            rows.append(
                (
                    length,
                    next_rank[length],
                    n_slots * n_sequences,
                    first_sequence,
                    offset,
                    n_slots,
                )
            )
            next_rank[length] += n_slots * n_sequences
            offset += n_slots * length
        first_sequence += n_sequences
    columns = [[row[i] for row in rows] for i in range(len(SLOT_COLUMNS))]
    return pa.table([pa.array(values, pa.int64()) for values in columns], SLOT_COLUMNS)


def _with_rank(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based `rank` within each length, salting the window partitions to avoid skew."""
    block_rows = min(BLOCK_ROWS, int(sum(histogram.values()) * BLOCK_SHARE) + 1)
    lengths = range(max(histogram, default=0) + 1)
    n_blocks = nested_literal(
        [histogram.get(n, 0) // block_rows + 1 for n in lengths], "array<bigint>"
    )
    salted = pieces.withColumn(
        "block", F.pmod(F.xxhash64("row_no"), n_blocks[F.col("length")])
    )
    block_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    ) - F.col("count")
    block_sizes = salted.groupBy("length", "block").count()
    rank_in_block = F.row_number().over(
        Window.partitionBy("length", "block").orderBy("row_no")
    )
    return salted.join(
        block_sizes.select("length", "block", block_offset.alias("before")),
        ["length", "block"],
    ).withColumn("rank", F.col("before") + rank_in_block - 1)
