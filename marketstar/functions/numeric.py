"""Guarded arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def tile_of_position(position: Column, total: Column, tiles: int) -> Column:
    """Tile number (1..tiles) of a 1-based position among ``total`` ordered rows.

    The rows are cut into ``tiles`` runs whose sizes differ by at most one,
    larger runs first, exactly as SQL's NTILE does.
    """
    q = F.floor(total / F.lit(tiles))
    m = total - q * F.lit(tiles)
    cut = m * (q + 1)
    big = F.floor((position - 1) / (q + 1)) + 1
    small = m + F.floor((position - 1 - cut) / F.greatest(q, F.lit(1))) + 1
    return F.when(position <= cut, big).otherwise(small).cast("int")
