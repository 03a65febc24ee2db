"""Skew-tolerant joins for data dominated by a hot key, such as a walk-in account or a bestseller."""

import operator
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillwise.operators.lanes import find_frequent_values
from tillwise.session import get_option_bytes, get_shuffle_partitions
from tillwise.sources.workspace import cached_by

# Fraction of rows at which a key is considered hot. The frequent-items sketch reports at most 200 keys. Milder skew
# is left to Spark's adaptive (AQE) skew join handling, since the cost of merging sketches is quadratic in their size.
HOT_KEY_THRESHOLD = 0.01

# Spark's broadcast threshold assumes compressed files, which expand by roughly this factor in memory.
_TYPICAL_COMPRESSION_RATIO = 4

# Salt buckets are hash-partitioned, so several per task are needed to spread a hot key evenly.
_SHARES_PER_TASK = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality; ``how`` is inner, left, semi or anti."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Measure ``table`` and return whether it is small enough to broadcast.

    The limit is derived from ``spark.sql.autoBroadcastJoinThreshold`` and is 40 MB by default. Spark's own estimate
    is not used because it reflects the compressed file size, which can be arbitrarily smaller than the in-memory size.
    """
    threshold = get_option_bytes(
        table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if threshold <= 0:
        return False
    variable_field_sizes = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in table.schema
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        )
    ]
    row_bytes = sum(variable_field_sizes, lit(8 * len(table.columns)))
    return (
        table.agg(F.sum(row_bytes)).first()[0] or 0
    ) <= threshold * _TYPICAL_COMPRESSION_RATIO


class Lookup:
    """Skew-tolerant join of a large DataFrame, ``rows``, to lookup tables with one row per join key.

    If ``small`` is set (see :func:`fits_broadcast`), lookup tables are broadcast. Otherwise a sketch detects the
    hot keys in ``rows``; only the lookup rows for those keys are broadcast, and the remaining keys use a sort-merge
    join. The sketch is computed once and reused, so a loop can join new tables without recomputing it.

    If ``tasks`` is given, shuffled rows are spread over at least that many partitions. This helps when the join
    output is much larger than its input.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        small: bool,
        match_nulls: bool = False,
        tasks: int | None = None,
    ):
        self._rows = rows
        self._keys = list(keys)
        self._match_nulls = match_nulls
        self._is_hot = None if small else _has_hot_key(rows, self._keys)
        self._to_shuffle = None if small else rows.filter(~self._is_hot)
        if tasks and not small:
            self._to_shuffle = self._to_shuffle.repartition(tasks, *self._keys)

    def join(self, table: DataFrame, how: str = "left") -> DataFrame:
        """Join the rows to ``table``; ``how`` is inner, left, semi or anti."""
        if self._to_shuffle is None:
            return self._join(self._rows, broadcast(table), how)
        hot_joined = self._join(
            self._rows.filter(self._is_hot), broadcast(table.filter(self._is_hot)), how
        )
        return hot_joined.unionByName(
            self._join(self._to_shuffle, table.hint("merge"), how)
        )

    @contextmanager
    def shuffled_once(self) -> Iterator["Lookup"]:
        """Yield a lookup with its rows cached and partitioned by key, so repeated joins shuffle only the table."""
        if self._to_shuffle is None:
            yield self
            return
        cached_lookup = copy(self)
        with cached_by(
            self._to_shuffle, *self._keys, for_joins=True
        ) as cached_lookup._to_shuffle:
            yield cached_lookup

    def _join(self, rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
        if self._match_nulls:
            return null_safe_join(rows, table, self._keys, how)
        return rows.join(table, self._keys, how)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    match_nulls: bool = False,
    tasks: int | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame, ``rows``, to a lookup ``table`` with one row per join key; see :class:`Lookup`.

    The table is read more than once, so materialize it first if it is expensive to compute.

    With a large table, ``rows`` is evaluated up to three times: for the sketch, the hot keys and the remaining keys.
    This compounds across chained lookups. To avoid it, pass ``origin``: a materialized table with the join keys and
    columns that distinguish the rows, such as an id. The sketch then scans ``origin``, and ``rows`` is evaluated once.
    """
    can_broadcast = fits_broadcast(table)
    if can_broadcast or origin is None:
        return Lookup(rows, keys, can_broadcast, match_nulls, tasks).join(table, how)
    # Salt hot keys to spread their rows across all tasks, and replicate the lookup row for each salt value.
    hot_key_salts = _SHARES_PER_TASK * (
        tasks or get_shuffle_partitions(rows.sparkSession)
    )
    num_salts = when(_has_hot_key(origin, keys), hot_key_salts).otherwise(1)
    salted = rows.withColumn("_share", pmod(F.hash(*origin.columns), num_salts))
    on = [*keys, "_share"]
    salted = salted.repartition(tasks, *on) if tasks else salted
    replicas = table.withColumn(
        "_share", explode(sequence(lit(0), num_salts - 1))
    ).hint("merge")
    return (
        null_safe_join(salted, replicas, on, how)
        if match_nulls
        else salted.join(replicas, on, how)
    ).drop("_share")


def _has_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate for the hot keys in ``rows``. It only selects the join strategy, so it need not be exact."""
    key_hash = f"xxhash64({', '.join(keys)})"
    frequent = find_frequent_values(
        rows.selectExpr(f"{key_hash} AS key_hash"), "key_hash", HOT_KEY_THRESHOLD
    )
    hot_hashes = [str(row.item) for row in frequent.collect()]
    return (
        expr(f"{key_hash} IN ({', '.join(hot_hashes)})") if hot_hashes else lit(False)
    )
