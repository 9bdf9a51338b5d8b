"""Load rows one after another into a table that refuses those that break its constraints.

Which rows a table with two unique keys takes depends on their order: a row is refused only if
a row taken before it holds its key, and a refused row stands in nobody's way. Here most rows
are settled at once: a row that comes first under both of its keys is taken, whatever happens
to the others, and everyone else who shares a key with it is refused. Rounds of this settle all
but long chains of conflicts. What is left of those is walked in order, a bounded number of
rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordclean.schemas import EXTRACT_ORDER, LENGTH_LIMITS, NOT_NULL_COLUMNS
from recordclean.sources.io import stage

#: Unsettled rows that one task walks in order.
WALKED_ROWS = 200_000

LOADED, NOT_NULL, LENGTH, PRIMARY_KEY, UNIQUE = "loaded", "not null", "length", "primary key", "unique email"


def _take_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order, those that a table takes if they come one by one."""
    keys, values = set(), set()
    for batch in batches:
        taken = []
        for key, value in zip(batch.column("key").to_pylist(), batch.column("value").to_pylist()):
            taken.append(key not in keys and value not in values)
            if taken[-1]:
                keys.add(key)
                values.add(value)
        yield batch.filter(pa.array(taken, pa.bool_()))


def _first_under_both(rows: DataFrame) -> DataFrame:
    """Rows that come before all others with their key, and before all others with their value."""
    by_key = rows.groupBy("key").agg(F.min("place").alias("place"))
    by_value = rows.groupBy("value").agg(F.min("place").alias("place"))
    return rows.join(by_key, ["key", "place"], "left_semi").join(by_value, ["value", "place"], "left_semi").select("place", "key", "value")


def take_by_two_keys(rows: DataFrame) -> DataFrame:
    """Of rows ``place, key, value``, those taken if none may share a key or value with one before.

    ``place`` is unique and orders the rows. Equal to walking them one by one: each round only
    settles rows whose fate no unsettled row can change.
    """
    taken, left, before = None, rows.select("place", "key", "value"), None
    while True:
        count = left.count()
        walk = before is not None and (count <= WALKED_ROWS or count > before * 0.7)
        if walk:
            # Rounds no longer pay: the first rows in order depend on no others.
            first = left.orderBy("place").limit(WALKED_ROWS).coalesce(1).sortWithinPartitions("place")
            found = stage(first.mapInArrow(_take_in_order, left.schema), "taken")
        else:
            found = stage(_first_under_both(left), "taken")
        taken = found if taken is None else taken.unionByName(found)
        if not count or (walk and count <= WALKED_ROWS):
            return taken
        left = stage(left.join(found, "key", "left_anti").join(found, "value", "left_anti").select("place", "key", "value"), "unsettled")
        before = count


def enforce_constraints(
    rows: DataFrame,
    order_by: Sequence[str] = EXTRACT_ORDER,
    key: str = "employee_id",
    unique: str = "email",
    not_null: Sequence[str] = NOT_NULL_COLUMNS,
    limits: Mapping[str, int] = LENGTH_LIMITS,
) -> DataFrame:
    """``rows`` with ``outcome``: what an empty table does with each, offered in order.

    The first that applies: ``not null`` and ``length`` for a row that breaks such a constraint
    itself, ``primary key`` or ``unique email`` if a row loaded before it has its key or its
    email, else ``loaded``. ``order_by`` must tell all rows apart.
    """
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in (key, *not_null)])
    too_long = reduce(lambda a, b: a | b, [F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)) for c, n in limits.items()])
    own = F.when(missing, F.lit(NOT_NULL)).when(too_long, F.lit(LENGTH))
    offered = stage(rows.withColumns({"_place": F.struct(*order_by), "_own": own}), "offered")
    sound = offered.filter(F.col("_own").isNull()).select(F.col("_place").alias("place"), F.col(key).alias("key"), F.col(unique).alias("value"))
    holders = take_by_two_keys(sound).select(F.col("key").alias("_key"), F.col("place").alias("_taken"))
    judged = offered.join(holders, F.col(key) == F.col("_key"), "left")
    outcome = (
        F.when(F.col("_own").isNotNull(), F.col("_own"))
        .when(F.col("_taken") == F.col("_place"), F.lit(LOADED))
        .when(F.col("_taken") < F.col("_place"), F.lit(PRIMARY_KEY))
        .otherwise(F.lit(UNIQUE))
    )
    return judged.select(*rows.columns, outcome.alias("outcome"))
