"""Prefilter a large table with a Bloom filter before joining it to a much smaller one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql import quote_identifier

# The filter is broadcast, so it is capped at this many 64-bit words regardless of input size.
N_WORDS = 1 << 20
BITS_PER_ROW = 3


def apply_bloom_filter(
    large_df: DataFrame, small_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``large_df`` that match ``small_df`` on ``columns``, plus false positives.

    Uses a blocked Bloom filter, so ``large_df`` is scanned but not shuffled. The false positive
    rate rises once ``small_df`` exceeds about ten million rows, but there are no false negatives.
    """
    key_hash = f"xxhash64({', '.join(map(quote_identifier, columns))})"
    word_index = f"shiftrightunsigned({key_hash}, 32) % {N_WORDS}"
    bit_exprs = [
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(BITS_PER_ROW)
    ]
    bitmask = " | ".join(bit_exprs)
    bloom_df = small_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _set")
    )
    might_contain = F.expr(f"{word_index} = _word AND (({bitmask}) & ~_set) = 0")
    return large_df.join(F.broadcast(bloom_df), might_contain, "left_semi")
