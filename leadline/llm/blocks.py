"""Comparing rows of neighbouring cells in blocks of bounded size.

Joins that must look at many pairs of rows never gather a whole group in one task. Rows carry
integer cell coordinates such that a pair can only match in the same or an adjacent cell. A cell
with many rows is cut into parts by a hash of the row id, and every pair of parts of the same
or adjacent cells meets in one task of its own.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadline.session import reliable_checkpoint

SENT_BYTES = 1 << 25  # of rows that are sent to every executor, at most
ROW_BYTES = 40  # what a row takes in a sent table besides its values


def sent_if_few(rows: DataFrame) -> DataFrame:
    """Short rows for a join with whole texts: sent to all executors if few, so that texts stay put.

    Sent rows pass through the driver's memory. More than ``SENT_BYTES`` of them, lists and texts
    in full, are joined by a shuffle of both sides, with the same result.
    """
    rows = reliable_checkpoint(rows)
    long = [f.name for f in rows.schema.fields if isinstance(f.dataType, (T.StringType, T.ArrayType))]
    size = F.lit(ROW_BYTES + 8 * len(rows.columns))
    if long:
        size += F.octet_length(F.to_json(F.struct(*long)))
    return F.broadcast(rows) if (rows.agg(F.sum(size)).first()[0] or 0) <= SENT_BYTES else rows


def plan_meetings(rows: DataFrame, within: list[str], cells: list[str], row_id: str,
                  block_rows: int, weight: str | None = None, settled: str | None = None) -> DataFrame:
    """``rows`` with ``block`` (the row's own part) and ``meetings`` (names of the tasks it goes to).

    ``within`` columns must be equal for a match. ``block_rows`` bounds a part, in rows or in
    units of the ``weight`` column. Exploding ``meetings`` and grouping by it gives, for every
    pair of parts that may hold matches, one group with the rows of both; a part also meets
    itself. Each pair of rows shares at most one meeting in which both blocks differ, or, for
    rows of one block, exactly one meeting that holds that block alone.

    Rows with the same value in ``settled`` need not meet; NULL says nothing. Rows that need not
    meet any other are left out.
    """
    keys = [*within, *cells]
    group = F.coalesce(F.col(settled).cast("string"), F.lit("")) if settled else F.lit("")
    rows = rows.withColumn("_group", group)
    amount = F.sum(weight) if weight else F.count("*")
    sizes = rows.groupBy(*keys, "_group").agg(F.ceil(amount / F.lit(block_rows)).cast("int").alias("_parts"))
    shifts = F.array(*[F.struct(*[F.lit(s).alias(f"_s{i}") for i, s in enumerate(shift)])
                       for shift in product((-1, 0, 1), repeat=len(cells))])
    name = F.concat_ws(",", *[F.col(c).cast("string") for c in cells], "_group")
    near = (sizes.withColumn("_shift", F.explode(shifts))
            .select(*within, *[(F.col(c) + F.col(f"_shift._s{i}")).alias(c) for i, c in enumerate(cells)],
                    F.struct(name.alias("cell"), F.col("_parts").alias("parts"), F.col("_group").alias("group")).alias("_other")))
    plan = sent_if_few(sizes.join(near, keys).where("_group = '' OR _group != _other.group").groupBy(*keys, "_group", "_parts")
                       .agg(F.collect_list("_other").alias("_others")))  # the groups of at most 3 ** len(cells) cells
    own = F.concat_ws("/", name, F.pmod(F.xxhash64(row_id), F.col("_parts")).cast("string"))
    others = F.flatten(F.transform("_others", lambda o: F.transform(
        F.sequence(F.lit(0), o["parts"] - 1), lambda k: F.concat_ws("/", o["cell"], k.cast("string")))))
    prefix = F.concat_ws("|", *[F.col(c).cast("string") for c in within])
    return (rows.join(plan, [*keys, "_group"]).withColumn("block", own)
            .withColumn("meetings", F.transform(others, lambda o: F.concat_ws(
                "|", prefix, F.least(o, F.col("block")), F.greatest(o, F.col("block")))))
            .drop("_parts", "_others", "_group"))
