"""Setting apart the few rows that a join or a window can affect, so that all others need no shuffle.

The wanted keys leave marks in a Bloom filter, kept as a table of 64-bit words. That table has a fixed
greatest size and is thus safe to broadcast. It catches every row with a wanted key and some others, more
of them as it fills up, so the caught rows still go through the exact step.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillwatch.operators.skew import repartition_unless_skewed
from tillwatch.session import materialize

_WORD_INDEX_BITS = 19
_BITS_PER_KEY = 4
_BIT_INDEX_BITS = 6

_DIGEST = "_digest"
_WORD_NO = "_word_no"
_WORD = "_word"


class BloomFilterSplit(NamedTuple):
    """The rows that may have a wanted key, and those that cannot."""

    caught: DataFrame
    passed: DataFrame


class Sieve:
    """Tells rows apart by ``keys``, with null equal to null. Making one runs a job right away."""

    def __init__(self, digests: DataFrame, keys: Sequence[str]):
        digest = col(_DIGEST)
        words = digests.groupBy(_word_no(digest).alias(_WORD_NO)).agg(
            bit_or(_bloom_mask(digest)).alias(_WORD)
        )
        self._keys = keys
        self._words = materialize(words, "sieve")

    @classmethod
    def of_keys(cls, wanted: DataFrame, keys: Sequence[str]) -> "Sieve":
        """A sieve for the keys of ``wanted``. The rows to be sifted must hold them with the same types."""
        return cls(wanted.select(_digest(keys)), keys)

    @classmethod
    def of_repeats(cls, rows: DataFrame, keys: Sequence[str]) -> "Sieve":
        """A sieve for the keys that occur more than once. Only a short digest of each row is shuffled."""
        digests = rows.select(_digest(keys))
        counts = (
            (repartition_unless_skewed(digests, [_DIGEST]) or digests)
            .groupBy(_DIGEST)
            .count()
        )
        return cls(counts.filter(col("count") > 1), keys)

    def sift(self, rows: DataFrame, also: Column | bool = False) -> BloomFilterSplit:
        """Split rows in two, each half by a scan of its own. Those for which ``also`` is true are caught as well."""
        digest = col(_DIGEST)
        probed = rows.select("*", _digest(self._keys)).join(
            broadcast(self._words), _word_no(digest) == col(_WORD_NO), "left"
        )
        is_caught = (
            (col(_WORD).bitwiseAND(_bloom_mask(digest)) == _bloom_mask(digest)) | also
        ).eqNullSafe(True)
        return BloomFilterSplit(
            *(
                probed.filter(side).select(*rows.columns)
                for side in (is_caught, ~is_caught)
            )
        )


def _digest(keys: Sequence[str]) -> Column:
    return shiftrightunsigned(
        xxhash64(*keys), 64 - _WORD_INDEX_BITS - _BITS_PER_KEY * _BIT_INDEX_BITS
    ).alias(_DIGEST)


def _word_no(digest: Column) -> Column:
    return shiftright(digest, _BITS_PER_KEY * _BIT_INDEX_BITS)


def _bloom_mask(digest: Column) -> Column:
    places = (
        shiftright(digest, mark * _BIT_INDEX_BITS).bitwiseAND(
            (1 << _BIT_INDEX_BITS) - 1
        )
        for mark in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), place.cast("int"))
        for place in places
    )
    return reduce(lambda marks, bit: marks.bitwiseOR(bit), bits)
