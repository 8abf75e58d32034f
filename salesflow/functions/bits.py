"""Bit operations on 64-bit integers. Position 0 is the least significant bit."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, call_function, length, lit, when


def bit_mask(position: Column) -> Column:
    """Return a mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position)


def bits_below(value: Column, position: Column) -> Column:
    """Clear the bit at ``position`` and all higher bits."""
    return clear_bits(value, call_function("shiftleft", lit(-1).cast("long"), position))


def clear_bits(value: Column, mask: Column) -> Column:
    """Clear the bits of ``value`` that are set in ``mask``."""
    return value.bitwiseAND(bitwise_not(mask))


def highest_set_bit(value: Column) -> Column:
    """Return the position of the highest set bit, or null if no bit is set."""
    return when(value != 0, length(F.bin(value)) - 1)
