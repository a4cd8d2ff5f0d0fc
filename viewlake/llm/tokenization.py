"""Load and run Hugging Face `tokenizers` tokenizers inside Spark tasks."""

import os
import re
import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4
# Per-worker cache limits on chunk count and characters per chunk: about 60 MB in total.
MAX_CACHED_CHUNKS = 340_000
MAX_CACHED_CHUNK_LENGTH = 40
# Approximate bytes of text encoded per batch.
SLICE_BYTES = 2 * 2**20

# A chunk ends before the next space that follows a non-whitespace character.
CHUNK_PATTERN = re.compile(r"(?s).(?:[^ ]++|(?<=\s) )*+")
# The last two UTF-8 bytes of each non-ASCII whitespace character.
WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

# Latin, Greek and Cyrillic letters, which are normalised character by character.
PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
# Punctuation that ends a word's pre-token. Excludes apostrophes, which can start one such as 's.
PUNCTUATION = '.,;:!?"()#$%&*'


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def split_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts into chunks with a vectorized byte scan. A few chunks may remain unsplit."""
    contiguous = pa.concat_arrays([texts]).cast(pa.string())
    _, offsets_buffer, data_buffer = contiguous.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_byte = data[spaces - 1]
    prev_two_bytes = data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1]
    is_chunk_start = np.zeros(len(data) + 1, bool)
    is_chunk_start[spaces] = (prev_byte > ord(" ")) & ~np.isin(
        prev_two_bytes, WIDE_SPACE_ENDINGS
    )
    is_chunk_start[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_chunk_start).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data_buffer
    )
    return pa.ListArray.from_arrays(chunk_offsets.searchsorted(text_offsets), chunks)


class ChunkEncoder(dict[str, bytes]):
    """Lazily populated cache that maps `CHUNK_PATTERN` matches to packed token ids.

    Pre-tokens never cross chunk boundaries, so a text's ids are the concatenated ids of its
    chunks. This holds for tokenizers that drop spaces or attach them to the following word,
    such as byte-level BPE, but not for those that add a prefix to each text.

    Most chunks are one word of plain letters, and thus a single pre-token. These take a fast path
    straight to the model, using a character translation table built by probing the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._drops_white_space = self._pre_tokens("a \t\n\v\f\ra") == ["a", "a"]
        self._spellings = {ord(" "): self._pre_tokens("a a")[-1][:-1]}
        for letter in PLAIN_LETTERS:
            pre_token, *rest = self._pre_tokens(f"a{letter}a")
            if not rest:
                self._spellings[ord(letter)] = pre_token[1:-1]
        letters = "".join(
            letter for letter in PLAIN_LETTERS if ord(letter) in self._spellings
        )
        self._is_word = re.compile(f" ?[{letters}]+").fullmatch
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            set(token.content) <= set(f"{letters} {PUNCTUATION}")
            for token in added_tokens
        ):
            raise ValueError("added tokens must not look like ordinary text")

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(PUNCTUATION)
        if not self._is_word(word):
            ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
        elif word == chunk:
            ids = [token.id for token in self._merge(chunk.translate(self._spellings))]
        else:
            return self[word] + self[chunk[len(word) :]]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < MAX_CACHED_CHUNKS and len(chunk) <= MAX_CACHED_CHUNK_LENGTH:
            self[chunk] = packed
        return packed

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        chunks = (
            pc.ascii_split_whitespace if self._drops_white_space else split_chunks
        )(texts)
        ids = pa.ListArray.from_arrays(
            chunks.offsets, self.encode_chunks(chunks.values)
        )
        return pc.binary_join(ids, b"")

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of each chunk, looking up each distinct chunk only once."""
        dict_encoded = chunks.dictionary_encode()
        unique_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(list(map(self.__getitem__, unique_chunks)), pa.binary()).take(
            dict_encoded.indices
        )

    def ids(self, chunks: list[str]) -> bytes:
        """Return the concatenated token ids of consecutive chunks."""
        return b"".join(map(self.__getitem__, chunks))

    def _pre_tokens(self, text: str) -> list[str]:
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


class SharedTokenizer:
    """A tokenizer file that is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shared = spark.sparkContext.broadcast(
            {"file": Path(path).read_text("utf-8")}
        )

    def load(self) -> Tokenizer:
        """Create a task-local tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._shared.value["file"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encoder(self) -> ChunkEncoder:
        """Return the worker's encoder, cached in the broadcast value for reuse by later tasks."""
        worker_cache = self._shared.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = ChunkEncoder(self.load())
        return worker_cache["encoder"]

    def token_ids(self, text: Column) -> Column:
        """Encode a non-null text column as packed token ids, without adding special tokens."""

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                slice_ids = pc.binary_length(texts).to_numpy().cumsum() // SLICE_BYTES
                boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
                for start, end in pairwise([0, *boundaries, len(texts)]):
                    yield self.encoder().encode(texts[start:end])

        return encode(text)
