"""A fixed-size Bloom filter that drops most unmatched rows before a join's shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is broadcast to every executor and is capped at this many 64-bit words, regardless of key count.
FILTER_WORDS = 2**21


def bloom_filter_rows(
    probe_df: DataFrame, build_df: DataFrame, key_hash: Column
) -> DataFrame:
    """Keep probe rows whose 64-bit ``key_hash`` may be in ``build_df`` (false positive rate: ~1/134M per build key)."""
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = build_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    return probe_df.join(
        F.broadcast(bitmap_df),
        (word_index == bitmap_df["word"]) & (mask.bitwiseAND(bitmap_df["bits"]) != 0),
        "left_semi",
    )
