"""Randomness that comes from a row's values, so that it survives retries, reruns and repartitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 2019


def key_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of the columns. ``xxhash64`` passes over nulls, so their places are hashed too."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in columns)})"
    )


def md5_prefix_as_int(text: str) -> str:
    """SQL for the first eight hex digits of a text's MD5 as a number, which any other tool can reproduce."""
    return f"bigint(conv(substr(md5({text}), 1, 8), 16, 10))"


def md5_is_below(text: str, share: float) -> str:
    """SQL for whether ``md5_number`` is below a share, less than 1, of its range. Hex digits sort as numbers do."""
    return f"md5({text}) < '{math.ceil(share * 2**32):08x}'"
