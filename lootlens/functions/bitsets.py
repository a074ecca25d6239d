"""Exact bitsets for dense integers, such as days or sequential ids, stored as 64-bit words.

Grouping by :func:`word_index` and aggregating :func:`bit_mask` with ``bit_or`` deduplicates like ``distinct``,
but shuffles up to 64 members as a single row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, call_function, lit, shiftright

from lootlens.functions.numbers import column

_SHIFT = 6
WORD_SIZE = 2**_SHIFT


def word_index(value: Column | str) -> Column:
    """Return the index of the word that contains the bit for ``value``."""
    return shiftright(value, _SHIFT)


def bit_mask(value: Column | str) -> Column:
    """Return a 64-bit mask with only the bit for ``value`` set."""
    position = column(value).bitwiseAND(WORD_SIZE - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)


def member_count(bits: Column | str) -> Column:
    """Return the total number of set bits across non-overlapping words, as an aggregate expression."""
    return F.sum(bit_count(bits))
