"""Maintain exact token counts incrementally, without re-encoding whole documents after edits.

Each document has a segment tree whose leaves are short runs of whole pre-tokens. Each node stores
the character and token counts of its subtree. An edit is located using the character sums, only
the overlapping or adjacent leaves are re-encoded, and their ancestors' sums are updated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.llm.batches import batch_rows, map_rows
from viewlake.llm.corpus import null_to_empty, checkpoint_to_scratch
from viewlake.llm.tokenization import (
    CHUNK_PATTERN,
    ID_BYTES,
    SLICE_BYTES,
    ChunkEncoder,
    SharedTokenizer,
    split_chunks,
)

LEAF_CHUNKS = 32
# Maximum number of edits per document collected into a single row.
EDITS_PER_PASS = 100_000

# `encoded_chars` is the number of characters that the last call encoded for the document.
TOKEN_COUNTS_SCHEMA = """doc_id bigint, text string, char_sums array<int>, token_sums array<int>,
    n_tokens bigint, token_change bigint, encoded_chars bigint"""

Leaf = tuple[int, int]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one `TOKEN_COUNTS_SCHEMA` row per document, to store and later pass to `apply_edits`.

    Null text is treated as empty and has no tokens. Rows are counted independently, even when
    `doc_id` is null or duplicated. Other columns are ignored.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def count_partition_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batch_rows(rows, SLICE_BYTES):
            texts = pa.array([text for _, text in batch], pa.string())
            for (doc_id, text), tree in zip(
                batch, _build_count_trees(texts, tokenizer.encoder()), strict=True
            ):
                yield doc_id, text, *tree.arrays(), tree.n_tokens, 0, len(text)

    return map_rows(
        docs.select(F.col("doc_id").cast("bigint"), null_to_empty("text")),
        count_partition_tokens,
        TOKEN_COUNTS_SCHEMA,
    )


def apply_edits(
    token_counts: DataFrame, edits: DataFrame, tokenizer_path: str
) -> DataFrame:
    """Apply `edits` to `TOKEN_COUNTS_SCHEMA` rows and report the token delta as `token_change`.

    An edit replaces `removed` characters of document `doc_id` with `inserted`, beginning at
    `start`, a zero-based offset into the text after all earlier edits. Edits are ordered by
    `edit_no`, nulls first, with ties broken by content, and are not deduplicated. Ranges are
    clamped to the text. A null `start` means the end of the text, a null `removed` is zero and a
    null `inserted` is empty. Edits with unknown or null ids are ignored, and edits for a duplicate
    id apply to every matching row.
    """
    tokenizer = SharedTokenizer(token_counts.sparkSession, tokenizer_path)

    def replay_edits(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = tokenizer.encoder()
        for (
            doc_id,
            text,
            char_sums,
            token_sums,
            prev_tokens,
            token_change,
            encoded_chars,
            pending_edits,
        ) in rows:
            tree = CountTree(char_sums, token_sums)
            for edit in pending_edits or ():
                text, region_length = _apply_edit(tree, text, encoder, **edit["edit"])
                encoded_chars += region_length
            token_change += tree.n_tokens - prev_tokens
            yield doc_id, text, *tree.arrays(), tree.n_tokens, token_change, encoded_chars

    edit = F.struct(
        "start", "removed", null_to_empty("inserted").alias("inserted")
    ).alias("edit")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("edit_no", "edit")
    )
    numbered_edits = checkpoint_to_scratch(
        edits.select("doc_id", "edit_no", edit).withColumn("no", row_number)
    )
    max_edits = numbered_edits.agg(F.max("no")).first()[0] or 0

    current_counts = token_counts.select(
        *("doc_id", "text", "char_sums", "token_sums", "n_tokens"),
        *(
            F.lit(0).cast("bigint").alias(name)
            for name in ("token_change", "encoded_chars")
        ),
    )
    for offset in range(0, max_edits, EDITS_PER_PASS):
        pending_edits = (
            numbered_edits.filter(
                F.col("no").between(offset + 1, offset + EDITS_PER_PASS)
            )
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("no", "edit"))).alias("edits"))
        )
        current_counts = (
            checkpoint_to_scratch(current_counts) if offset else current_counts
        )
        current_counts = map_rows(
            current_counts.join(pending_edits, "doc_id", "left"),
            replay_edits,
            TOKEN_COUNTS_SCHEMA,
        )
    return current_counts


class CountTree:
    """Segment tree of character and token counts. The root is 1; n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars = chars
        self.tokens = tokens

    @classmethod
    def of(cls, leaves: list[Leaf]) -> CountTree:
        """Build a tree from (character count, token count) leaves, padding with empty leaves."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * width + leaves + [(0, 0)] * (width - len(leaves))
        tree = cls(*map(list, zip(*nodes)))
        tree._add_up(width, 2 * width - 1)
        return tree

    @property
    def n_tokens(self) -> int:
        """Total number of tokens in the text."""
        return self.tokens[1]

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the character and token sums as int32 arrays for storage."""
        return np.array(self.chars, np.int32), np.array(self.tokens, np.int32)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf at `position`, clamped to the text."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, first: int, last: int, leaves: list[Leaf]) -> None:
        """Replace nodes `first` to `last` inclusive with `leaves`, growing the tree if needed."""
        free_slots = last + 1 - first - len(leaves)
        if free_slots >= 0:
            padded_counts = zip(*leaves, *[(0, 0)] * free_slots)
            self.chars[first : last + 1], self.tokens[first : last + 1] = padded_counts
            self._add_up(first, last)
        else:
            nodes = list(zip(self.chars, self.tokens))
            spliced = nodes[len(nodes) // 2 : first] + leaves + nodes[last + 1 :]
            rebuilt_tree = self.of([leaf for leaf in spliced if leaf != (0, 0)])
            self.chars, self.tokens = rebuilt_tree.chars, rebuilt_tree.tokens

    def _add_up(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def _build_count_trees(texts: pa.Array, encoder: ChunkEncoder) -> Iterator[CountTree]:
    chunks = split_chunks(texts)
    token_counts = (
        pc.binary_length(encoder.encode_chunks(chunks.values)).to_numpy() // ID_BYTES
    )
    chunk_sizes = np.column_stack([pc.utf8_length(chunks.values), token_counts])
    for start, end in pairwise(chunks.offsets.to_pylist()):
        leaf_starts = np.arange(0, end - start, LEAF_CHUNKS)
        yield CountTree.of(
            np.add.reduceat(chunk_sizes[start:end], leaf_starts).tolist()
        )


def _apply_edit(
    tree: CountTree,
    text: str,
    encoder: ChunkEncoder,
    start: int | None,
    removed: int | None,
    inserted: str,
) -> tuple[str, int]:
    """Update the tree for one edit and return the new text and the re-encoded character count.

    A chunk boundary depends on one character on each side, so the re-encoded region spans from
    the leaf containing the character before the edit to the leaf containing the one after it.
    """
    start = len(text) if start is None else min(max(start, 0), len(text))
    end = min(start + max(removed or 0, 0), len(text))
    first_leaf, region_start = tree.leaf_at(start - 1)
    last_leaf, last_start = tree.leaf_at(end)
    region = (
        text[region_start:start]
        + inserted
        + text[end : last_start + tree.chars[last_leaf]]
    )
    chunks = CHUNK_PATTERN.findall(region)
    # Let leaves grow to twice their initial size, so that small edits rarely need a new leaf.
    fits_in_place = len(chunks) <= 2 * LEAF_CHUNKS * (last_leaf + 1 - first_leaf)
    tree.replace(
        first_leaf,
        last_leaf,
        _build_leaves(
            chunks, 2 * LEAF_CHUNKS if fits_in_place else LEAF_CHUNKS, encoder
        ),
    )
    return text[:start] + inserted + text[end:], len(region)


def _build_leaves(chunks: list[str], size: int, encoder: ChunkEncoder) -> list[Leaf]:
    batches = (chunks[start : start + size] for start in range(0, len(chunks), size))
    return [
        (sum(map(len, batch)), len(encoder.ids(batch)) // ID_BYTES) for batch in batches
    ]
