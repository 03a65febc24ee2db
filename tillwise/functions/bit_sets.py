"""Bitsets of integer IDs, in blocks of 64 consecutive values.

For sequential IDs, grouping by block shuffles far fewer rows than grouping by ID, and it never shuffles more.
Unlike distinct counts, bitsets for the same block can be merged with ``bit_or``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def bitset_block(id_col: str) -> Column:
    """Return the block index of the ID in ``id_col``."""
    return shiftright(id_col, 6)


def bitset_agg(id_col: str) -> Column:
    """Aggregate the IDs within one block into a bitset; null if there are none."""
    return expr(f"bit_or(shiftleft(1L, int({id_col} & 63)))")
