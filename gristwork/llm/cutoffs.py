"""The first rows of a table in some order, singled out by counting and without sorting the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

# One job counts at the midpoints of this many halvings, so that a 64-bit key takes at most 16 jobs.
BISECTION_STEPS_PER_JOB = 4


def first_n_filter(table: DataFrame, keys: Sequence[Column], count: int) -> Column:
    """A filter for the first ``count`` rows by ascending ``keys``: whole numbers that together tell all rows apart.

    The first key's cut-off is found by bisection. If only some of the rows that lie on it are wanted, the next key is
    bisected among those. ``table`` is read once per job, so it should be stored.
    """
    if count <= 0:
        return lit(False)
    key, *later = keys
    low, high, up_to_high = table.agg(F.min(key), F.max(key), F.count("*")).first()
    if up_to_high <= count:
        return lit(True)
    below_low, parts = 0, 1 << BISECTION_STEPS_PER_JOB
    while low < high and up_to_high > count:
        midpoints = sorted(
            {low + (high - low) * part // parts for part in range(1, parts)}
        )
        counts = table.agg(
            *(count_if(key <= midpoint) for midpoint in midpoints)
        ).first()
        for midpoint, up_to_midpoint in zip(midpoints, counts):
            if up_to_midpoint >= count:
                high, up_to_high = midpoint, up_to_midpoint
                break
            low, below_low = midpoint + 1, up_to_midpoint
    if up_to_high == count:
        return key <= high
    return (key < high) | (key == high) & first_n_filter(
        table.where(key == high), later, count - below_low
    )
