"""Z-order curve encoding (Morton, 1966) for clustering rows by spatial locality."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, nanvl, shiftleft

from skyhex.functions.values import clamp


def quantize(value: Column, low: float, high: float, bits: int) -> Column:
    """Clamp a value to ``[low, high]`` and scale it to a ``bits``-bit integer. NaN becomes null."""
    normalized = (clamp(nanvl(value, lit(None)), low, high) - low) / (high - low)
    return floor(normalized * ((1 << bits) - 1))


def z_value(x: Column, y: Column, bits: int) -> Column:
    """Interleave the low ``bits`` bits of ``x`` and ``y`` into a Morton code."""
    return sum(
        shiftleft(coord.bitwiseAND(1 << bit), bit + offset)
        for bit in range(bits)
        for offset, coord in enumerate((x, y))
    )
