"""Generate join keys that match all pairs of 64-bit fingerprints within Hamming distance 4.

Each fingerprint is split into three segments. By the pigeonhole principle, four bit errors leave
either one segment unchanged or two segments with exactly one error each. The first case is an
exact match on the segment. For the second, segments are decoded with the binary Golay code. The
code is perfect, so every 23-bit word has exactly one codeword within distance 3, and its one-bit
neighbours decode to at most six codewords. The codeword indices of two segments form a 24-bit key.
"""

from functools import cache
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.corpus import nested_literal

MAX_DISTANCE = 4

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# Golay code generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b1100_0111_0101
# (bit offset, width) of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))


def syndrome(word: int) -> int:
    """Return `word` modulo the generator polynomial: zero for codewords (indexed by high bits)."""
    for shift in reversed(range(INDEX_BITS)):
        if word >> (shift + CHECK_BITS) & 1:
            word ^= GENERATOR << shift
    return word


@cache
def index_corrections() -> list[list[int]]:
    """Return, per syndrome, the XOR masks that map a word's high bits to nearby codeword indices.

    The first mask decodes the word itself; the rest decode its one-bit neighbours.
    """
    bits = [1 << position for position in range(WORD_BITS)]
    errors = (
        sum(error_bits)
        for weight in range(4)
        for error_bits in combinations(bits, weight)
    )
    error_by_syndrome = {syndrome(error): error for error in errors}
    flips = [(flip, syndrome(flip)) for flip in (0, *bits)]
    return [
        list(
            dict.fromkeys(
                (error_by_syndrome[word_syndrome ^ delta] ^ flip) >> CHECK_BITS
                for flip, delta in flips
            )
        )
        for word_syndrome in range(1 << CHECK_BITS)
    ]


def nearby_codewords(word: Column) -> Column:
    """Return the indices of codewords within Hamming distance 4 of `word`, nearest first."""
    high_bits = F.shiftright(word, CHECK_BITS)
    check_bits = [syndrome(index << CHECK_BITS) for index in range(1 << INDEX_BITS)]
    word_syndrome = nested_literal(check_bits, "array<int>")[high_bits].bitwiseXOR(
        word % (1 << CHECK_BITS)
    )
    corrections = nested_literal(index_corrections(), "array<array<int>>")[
        word_syndrome
    ]
    return F.transform(corrections, lambda correction: high_bits.bitwiseXOR(correction))


def build_index_and_probe_keys(
    fingerprints_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the index and probe DataFrames, each with `fingerprint` and `key` columns.

    For any two fingerprints within `MAX_DISTANCE`, at least one has a probe key equal to an index
    key of the other. Exact-segment keys are negative and match in both directions.
    """
    segments = [
        F.shiftright("fingerprint", offset).bitwiseAND((1 << width) - 1).cast("int")
        for offset, width in SEGMENTS
    ]
    exact_keys = (
        F.bitwise_not(segment + (i << WORD_BITS)) for i, segment in enumerate(segments)
    )
    exact_keys_df = fingerprints_df.select(
        "fingerprint", F.explode(F.array(*exact_keys)).alias("key")
    )

    segment_pairs = (
        F.struct(F.lit(i).alias("pair"), first.alias("one"), second.alias("other"))
        for i, (first, second) in enumerate(combinations(segments, 2))
    )
    pairs_df = fingerprints_df.select("fingerprint", F.inline(F.array(*segment_pairs)))
    # One error in each of two segments flips both parities but preserves their joint parity. The key
    # therefore includes it, and only the fingerprint whose first segment has odd parity must probe.
    joint_parity = (F.bit_count("one") + F.bit_count("other")) % 2
    is_probe = F.bit_count("one") % 2 == 1
    key_prefix = F.shiftleft(2 * F.col("pair") + joint_parity, 2 * INDEX_BITS)
    join_key = (
        key_prefix + F.shiftleft("one_index", INDEX_BITS) + F.col("other_index")
    ).alias("key")

    index_df = pairs_df.filter(~is_probe)
    probe_df = pairs_df.filter(is_probe)
    for segment in ("one", "other"):
        codeword_indices = nearby_codewords(F.col(segment))
        index_df = index_df.withColumn(f"{segment}_index", codeword_indices[0])
        probe_df = probe_df.withColumn(f"{segment}_index", F.explode(codeword_indices))
    return (
        exact_keys_df.unionByName(index_df.select("fingerprint", join_key)),
        exact_keys_df.unionByName(probe_df.select("fingerprint", join_key)),
    )
