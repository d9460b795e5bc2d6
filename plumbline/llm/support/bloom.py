"""A blocked Bloom filter of 64-bit hashes, built and probed using only DataFrame functions.

All bits for a hash are in one machine word (Putze, Sanders and Singler 2007), so a probe is a single
lookup. The filter is a table of at most `BLOCKS` rows of `_BLOCK_WORDS` words (16 MB), regardless
of the number of members. With ten million members, the false positive rate is about 1%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
)

BLOCKS = 2**16
_BLOCK_WORDS = 32

# Offsets of the hash bits that select the word and the four bits to set in it. The highest bits are
# unused because they are far from uniform in a hash that was selected as a minimum.
_WORD_SHIFT = 16
_BIT_SHIFTS = (21, 27, 33, 39)


def flag_possible_members(
    rows: DataFrame, members: DataFrame, on: str, flag: str
) -> DataFrame:
    """Add a boolean column `flag` indicating whether the hash in column `on` may be in `members`.

    False positives are rare and there are no false negatives. `rows` is not shuffled. Null hashes
    never match.
    """
    block_idx, word_idx, mask = _locate_bits(col(on))
    words = members.where(col(on).isNotNull()).groupBy(
        block_idx.alias("_block"), word_idx.alias("word")
    )
    words = words.agg(bit_or(mask).alias("bits"))
    word_map = map_from_entries(collect_list(struct("word", "bits"))).alias("filled")
    word_indices = sequence(lit(0), lit(_BLOCK_WORDS - 1))
    dense_words = transform(word_indices, lambda i: coalesce(col("filled")[i], lit(0)))
    blocks = (
        words.groupBy("_block")
        .agg(word_map)
        .select("_block", dense_words.alias("_words"))
    )

    joined = rows.join(broadcast(blocks), block_idx == col("_block"), "left")
    all_bits_set = coalesce(
        col("_words")[word_idx].bitwiseAND(mask) == mask, lit(False)
    )
    return joined.withColumn(flag, all_bits_set).drop("_block", "_words")


def _locate_bits(hash_col: Column) -> tuple[Column, Column, Column]:
    """Return a hash's block index, word index within the block, and bitmask within the word."""

    def extract_index(shift: int, modulus: int) -> Column:
        return pmod(shiftright(hash_col, shift), lit(modulus)).cast("int")

    one = lit(1).cast("long")
    mask = lit(0).cast("long")
    for shift in _BIT_SHIFTS:
        mask = mask.bitwiseOR(call_function("shiftleft", one, extract_index(shift, 64)))
    return extract_index(0, BLOCKS), extract_index(_WORD_SHIFT, _BLOCK_WORDS), mask
