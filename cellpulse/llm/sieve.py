"""A sieve of fixed size that keeps most unwanted rows out of a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of one stored bitmap, and bits of the whole sieve (4 MB).
MAP_BITS = 2**15
BITS = 2**25


def sift(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted`` (a column of the same name).

    No wanted row is lost. Some others stay, more of them the more keys are wanted, so an
    exact join has to follow. However many keys there are, the sieve that is broadcast has
    the same size.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(BITS))
    # Dealt by part first: a task then builds a few bitmaps whole, instead of a piece of every one.
    sieve = (wanted.select(F.floor(bit / MAP_BITS).alias("sieve_part"), (bit % MAP_BITS).alias("bit")).repartition("sieve_part")
             .groupBy("sieve_part").agg(F.bitmap_construct_agg("bit").alias("sieve_bits")))
    byte = F.conv(F.hex(F.substring("sieve_bits", F.floor(bit % MAP_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    inside = byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0
    return (rows.withColumn("sieve_part", F.floor(bit / MAP_BITS)).join(F.broadcast(sieve), "sieve_part").filter(inside)
            .select(*rows.columns))
