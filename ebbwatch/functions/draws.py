"""Deterministic pseudorandom values derived from a seeded hash of the row key.

Values are stable across runs, repartitioning and task retries. Adding rows to a table does not
change the values for existing rows.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def shuffle_key(key_col: str, seed: str | int) -> Column:
    """Return the MD5 hex digest of '<key>|<seed>' for sorting rows in pseudorandom order."""
    return F.md5(F.concat(F.col(key_col).cast("string"), F.lit(f"|{seed}")))


def uniform_draw(key_col: str, seed: str | int) -> Column:
    """Return a uniform value in [0, 1): the first eight hex digits of the shuffle key divided by 2^32."""
    return (
        F.conv(F.substring(shuffle_key(key_col, seed), 1, 8), 16, 10).cast("bigint")
        / 2.0**32
    )


def draw_below(key_col: str, seed: str | int, fraction: float) -> Column:
    """Check whether the uniform draw is below `fraction`, comparing hex strings to avoid a conversion."""
    threshold = math.ceil(fraction * 2**32)
    return (
        F.lit(True)
        if threshold >= 2**32
        else shuffle_key(key_col, seed) < f"{threshold:08x}"
    )


def normal_draw(key_col: str, seed: str | int) -> Column:
    """Return a standard normal value using the Box-Muller transform of two uniform draws."""
    radius = F.sqrt(-2 * F.log(1 - uniform_draw(key_col, f"{seed}|radius")))
    return radius * F.cos(2 * math.pi * uniform_draw(key_col, f"{seed}|angle"))
