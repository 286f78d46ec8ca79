"""Hot-key detection and salted equi-joins.

A single key (the chore issue every team commits against, one busy commit) can hold a large
share of one side of a join. A plain shuffle join sends all of that key's rows to one task.
Keys that hold at least a given share of a side's rows are found with a mergeable top-k sketch in
one pass over the key columns; no key crosses the network for it, and there are at most
``1 / share`` of them, whatever the size of the data. Rows of a hot key are spread over as many
salts as they would fill shuffle partitions, by a deterministic hash of the row (so a retried
task gives the same salts), and the other side's rows of that key are repeated once per salt; a
key hot on both sides is spread over a grid of salts. Other keys keep salt 0, so their plan is an
ordinary equi-join. Adaptive execution's skew-join splitting stays on as well.

Key columns are strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOT_SHARE = 0.02  # of a side's rows; with more partitions, the share of one partition
_SEPARATOR = "\u001f"

_SALTS = "_salts"
_LEFT = "_left_salts"
_RIGHT = "_right_salts"

HotKeys = list[tuple[tuple[str, ...], int]]


def hot_share(spark: SparkSession) -> float:
    """The share of rows from which a key would make a task larger than the others."""
    return min(HOT_SHARE, 1 / int(spark.conf.get("spark.sql.shuffle.partitions")))


def find_hot_keys(sides: dict[str, tuple[DataFrame, list[str]]], share: float | None = None) -> dict[str, HotKeys]:
    """Hot keys of several join sides: name -> [(key values, salts)], at most ``1 / share`` each.

    Each side is (frame, key columns); sides sharing a frame are read in one scan. Counts are
    estimates, which only decide how rows are spread, never the result.
    """
    spark = next(iter(sides.values()))[0].sparkSession
    share = share or hot_share(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    top = int(1 / share) + 1
    by_frame: dict[int, tuple[DataFrame, list[tuple[str, list[str]]]]] = {}
    for name, (df, keys) in sides.items():
        by_frame.setdefault(id(df), (df, []))[1].append((name, keys))
    union = None
    for df, named_keys in by_frame.values():
        joined = df.select(*[F.concat_ws(_SEPARATOR, *keys).alias(name) for name, keys in named_keys])
        found = joined.agg(F.count("*").alias("rows"), *[
            F.expr(f"approx_top_k(`{name}`, {top}, {8 * top})").alias(name) for name, _ in named_keys])
        for name, _ in named_keys:
            one = found.select(F.lit(name).alias("side"), "rows", F.col(f"`{name}`").alias("keys"))
            union = one if union is None else union.union(one)
    out: dict[str, HotKeys] = {}
    for r in union.collect():
        out[r["side"]] = [(tuple(k["item"].split(_SEPARATOR)), max(2, -(-k["count"] * partitions // r["rows"])))
                          for k in r["keys"] or [] if k["count"] >= share * r["rows"] and k["count"] > 1]
    return out


def hot_key_frame(spark: SparkSession, keys: list[str], left_hot: HotKeys, right_hot: HotKeys) -> DataFrame:
    """One row per hot key with its left and right salt counts (1 where a side is not hot)."""
    lh, rh = dict(left_hot), dict(right_hot)
    schema = T.StructType([*(T.StructField(k, T.StringType(), True) for k in keys),
                           T.StructField(_LEFT, T.IntegerType(), False), T.StructField(_RIGHT, T.IntegerType(), False)])
    rows = [(*k, lh.get(k, 1), rh.get(k, 1)) for k in sorted(set(lh) | set(rh), key=lambda t: tuple(map(str, t)))]
    return spark.createDataFrame(rows, schema)


def _salted(df: DataFrame, hot: DataFrame, keys: list[str], own: str, other: str,
            own_salt: str, other_salt: str) -> DataFrame:
    cols = df.columns
    return (df.join(hot, keys, "left")
            .withColumn(own_salt, F.when(F.col(own).isNull(), F.lit(0))
                        .otherwise(F.pmod(F.xxhash64(*cols), F.col(own))).cast("int"))
            .withColumn(other_salt, F.explode(F.when(F.col(other).isNull(), F.array(F.lit(0)))
                                              .otherwise(F.sequence(F.lit(0), F.col(other) - 1))))
            .drop(_LEFT, _RIGHT))


def salted_join(left: DataFrame, right: DataFrame, keys: list[str], left_hot: HotKeys = (),
                right_hot: HotKeys = (), how: str = "inner") -> DataFrame:
    """Inner equi-join on ``keys`` with hot keys spread over a grid of salts.

    A key hot on the left with ``a`` salts and on the right with ``b`` salts (1 when not hot
    there) is split into ``a x b`` join keys: each left row takes salt ``hash mod a`` and is
    repeated over the ``b`` right salts, each right row the reverse, so every matching pair
    meets exactly once and a key that is large on both sides is still spread out. The result
    has the columns of ``left.join(right, keys)`` and exactly its rows.

    ``how="left_semi"`` or ``"left_anti"`` keeps or drops left rows by whether the key exists on
    the right; only the left side is salted then, and the right side's rows of a hot key (best
    a distinct key set) are repeated once per salt.
    """
    if how in ("left_semi", "left_anti"):
        if not left_hot:
            return left.join(right, keys, how)
        hot = F.broadcast(hot_key_frame(left.sparkSession, keys, list(left_hot), []))
        l_salted = _salted(left, hot, keys, _LEFT, _RIGHT, "_s_left", "_s_right")
        r_salted = _salted(right.select(*keys), hot, keys, _RIGHT, _LEFT, "_s_right", "_s_left")
        return l_salted.join(r_salted, keys + ["_s_left", "_s_right"], how).select(*left.columns)
    if how != "inner":
        raise ValueError(f"unsupported join type {how!r}")
    if not left_hot and not right_hot:
        return left.join(right, keys, "inner")
    hot = F.broadcast(hot_key_frame(left.sparkSession, keys, list(left_hot), list(right_hot)))
    l_salted = _salted(left, hot, keys, _LEFT, _RIGHT, "_s_left", "_s_right")
    r_salted = _salted(right, hot, keys, _RIGHT, _LEFT, "_s_right", "_s_left")
    joined = l_salted.join(r_salted, keys + ["_s_left", "_s_right"], "inner").drop("_s_left", "_s_right")
    return joined.select(*keys, *[c for c in left.columns if c not in keys],
                         *[c for c in right.columns if c not in keys])


def merge_hot(*lists: HotKeys) -> HotKeys:
    """Hot keys of several sources, keeping the largest salt count per key."""
    out: dict[tuple[str, ...], int] = {}
    for hot in lists:
        for k, salts in hot:
            out[k] = max(out.get(k, 1), salts)
    return sorted(out.items(), key=lambda kv: tuple(map(str, kv[0])))


def skew_safe_join(left: DataFrame, right: DataFrame, keys: list[str], *, salted: bool = True,
                   share: float | None = None) -> DataFrame:
    """Inner join whose hot keys (on either side) are salted; ``salted=False`` gives a plain join."""
    if not salted:
        return left.join(right, keys, "inner")
    hot = find_hot_keys({"left": (left, keys), "right": (right, keys)}, share)
    return salted_join(left, right, keys, hot["left"], hot["right"])
