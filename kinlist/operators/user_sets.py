"""Pre-shuffle filtering of large tables by a set of users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlist.runtime import (
    BROADCAST_BYTES,
    checkpoint,
    is_within_broadcast_limit,
    checkpoint_with_metrics,
    table_size_aggregates,
)

# Gives the Bloom filter a false positive rate of about 1%.
BLOOM_BITS_PER_USER = 16
MAX_BLOOM_WORDS = BROADCAST_BYTES // 8

_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, hash(user_id, {seed}))" for seed in range(3)
)


class UserSet:
    """A checkpointed set of ``user_id`` values used to filter other tables.

    Attributes:
        rows: The checkpointed input, with a broadcast hint if it is small enough.
    """

    def __init__(self, users: DataFrame):
        checkpointed, (n_rows, n_bytes) = checkpoint_with_metrics(
            users, *table_size_aggregates(users)
        )
        self.is_exact = is_within_broadcast_limit(n_rows, n_bytes)
        self.rows = F.broadcast(checkpointed) if self.is_exact else checkpointed
        self._may_hold = None if self.is_exact else _bloom_filter(checkpointed, n_rows)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these users at scan time, allowing false positives unless ``is_exact``.

        A set that is too large to broadcast is applied as a Bloom filter of bounded size.
        """
        if self.is_exact:
            return df.join(self.rows, "user_id", "left_semi")
        return df.filter(self._may_hold)

    def confirm(self, prefiltered: DataFrame) -> DataFrame:
        """Remove the false positives left by ``narrow``. Aggregate hot keys first to avoid skew."""
        return (
            prefiltered
            if self.is_exact
            else prefiltered.join(self.rows, "user_id", "left_semi")
        )


def _bloom_filter(users: DataFrame, n_users: int) -> Column:
    """Build a Bloom filter predicate for ``users``. Each user sets three bits of one 64-bit word."""
    n_words = min(n_users * BLOOM_BITS_PER_USER // 64 + 1, MAX_BLOOM_WORDS)
    word_index = F.pmod(F.xxhash64("user_id"), F.lit(n_words))
    bitset = (
        users.select(word_index.alias("word"), F.expr(_BLOOM_MASK_SQL).alias("bits"))
        .union(users.sparkSession.range(n_words).selectExpr("id", "0L"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS words"))
    )
    word_bits = F.get(checkpoint(bitset).scalar(), word_index.cast("int"))
    return F.bitwise_not(word_bits).bitwiseAND(F.expr(_BLOOM_MASK_SQL)) == 0
