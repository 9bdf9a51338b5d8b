"""Leave out rows that cannot match before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the bitmap; its size, about 10 MB as a table, doesn't grow with the data.
BITMAP_WORDS = 1 << 18


def _place(key: str) -> tuple[Column, Column]:
    spread = F.xxhash64(key)
    return F.pmod(spread, F.lit(BITMAP_WORDS)), F.shiftrightunsigned(spread, 58).cast("int")


def likely_matches(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """Rows whose ``key`` may occur in ``wanted``: all that do, and few others.

    The bitmap of the wanted keys has a fixed size and is broadcast. It serves up to some
    ten million keys; with more it lets most rows pass, and the join does the rest.
    """
    word, bit = _place(wanted_key)
    bitmap = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    word, bit = _place(key)
    marked = rows.withColumns({"_own_word": word, "_own_bit": bit})
    passed = marked.join(F.broadcast(bitmap), F.col("_own_word") == F.col("_word")).filter("(shiftright(_bits, _own_bit) & 1L) = 1L")
    return passed.select(*rows.columns)
