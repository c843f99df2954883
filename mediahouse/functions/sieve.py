"""Leaving out rows that a join would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every task gets at most so many words of 64 bits: 4 MB, and as much again for their numbers.
WORDS = 1 << 19


def _place(key: Column) -> tuple[Column, Column]:
    """The word that a key falls in, and its bit there."""
    number = F.xxhash64(key)
    bit = F.shiftrightunsigned(number, 58).cast("int")  # 0 to 63
    return F.pmod(number, F.lit(WORDS)), F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def sieved(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` may be among those of ``wanted``: all that are, and some that aren't.

    Each wanted key sets one of 34 million bits, which go to every task, so no row is
    shuffled.  With five million wanted keys about one in seven of the other rows stays.  An
    exact join has to follow."""
    word, bit = _place(F.col(key))
    marks = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return (
        rows.join(F.broadcast(marks), word == F.col("_word"))
        .where(F.col("_bits").bitwiseAND(bit) != 0)
        .select(*rows.columns)
    )
