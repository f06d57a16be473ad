"""Reproducible random assignment of rows to train and test.

A row's side depends only on the seed and its key columns: the first eight
hex digits of ``md5(seed | key...)`` read as an unsigned 32-bit number, below
``share * 2**32`` means the chosen side. The assignment is therefore the same
however the data are partitioned or ordered, and adding other users' rows
leaves existing assignments unchanged (unlike ``randomSplit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = 2**32


def hash_fraction_below(keys: Sequence[str], seed: int | str, share: float, salt: str = "") -> Column:
    """True for about ``share`` of the distinct key tuples."""
    parts = [F.lit(f"{salt}{seed}")] + [F.col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return bucket < F.lit(int(share * _SPAN))


def train_test_label(keys: Sequence[str], seed: int = 2, train_share: float = 0.8) -> Column:
    return F.when(hash_fraction_below(keys, seed, train_share), F.lit("train")).otherwise(F.lit("test"))
