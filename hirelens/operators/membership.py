"""Filters of fixed size that tell early which rows can have a partner in a join.

Long rows that a join would drop need not be moved for it. All wanted values pass, and a
few others by chance, so the join itself stays.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One bit for each possible remainder of a value. The divisor is a prime, so that values which
#: differ in their high bits only, like numbers made of a file's and a row's, have remainders of their own.
FILTER_BITS = (1 << 27) - 39


def passing_values(rows: DataFrame, column: str) -> np.ndarray:
    """A bit for each possible remainder by FILTER_BITS, set for those of the column's values."""
    place = F.pmod(F.col(column), F.lit(FILTER_BITS)) + 1  # these functions count from 1
    parts = rows.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((FILTER_BITS // 32768 + 1, 4096), np.uint8)
    for part, bits in parts.collect():
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def may_pass(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = np.mod(values, FILTER_BITS)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def rows_that_may_pass(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose `column`, a long without nulls, is among those of `wanted`, and a few others."""
    bits = rows.sparkSession.sparkContext.broadcast(passing_values(wanted, column))
    passes = F.pandas_udf(lambda values: values.__class__(may_pass(bits.value, values.to_numpy())), "boolean", F.PandasUDFType.SCALAR)
    return rows.where(passes(column))
