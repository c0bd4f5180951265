"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. Starting from a random shard each, linked
documents move towards the shard that holds most of their group, as in Ugander
and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (WSDM
2013). Moves between two shards are matched and the rest is limited by quotas;
unlinked documents move the other way, so the shards stay even.

Each round is one aggregation and one join over narrow rows (ids and hashes,
never texts). Only a table of shard-to-shard counts reaches the driver. A group
too large for a shard moves row by row, so it fills shards without upsetting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TEXT = ("text_hash", "text_crc32", "size")  # together they tell texts apart


def _accepted(wanted: dict[tuple[int, int], int], load: list[int], free: list[int]) -> tuple[dict, list[float]]:
    """Accepted moves for each pair of shards, and the load of every shard after them.

    Opposite moves cancel out; beyond them a shard takes in only as many rows as
    it has unlinked ones that can leave again.
    """
    mean = sum(load) / len(load)
    flow = {(i, j): float(min(w, wanted.get((j, i), 0))) for (i, j), w in wanted.items()}
    level = [float(x) for x in load]
    for (i, j), w in sorted(wanted.items(), key=lambda x: -x[1]):
        more = max(0.0, min(w - flow[i, j], mean + free[j] - level[j]))
        flow[i, j] += more
        level[i], level[j] = level[i] - more, level[j] + more
    return flow, level


def _uniform(*of: Column | str) -> Column:
    """A number from 0 to 1 that depends on the given columns alone."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 30)) / float(1 << 30)


def _lookup(values: list[float], index: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), index)


def propagate(rows: DataFrame, shards: int, rounds: int = 8) -> DataFrame:
    """Move linked rows together while unlinked ones make room.

    ``rows`` has a unique ``row``, the text's hashes, the ``copies`` of its text and a ``shard``.
    """
    for k in range(rounds):
        held = rows.where("copies > 1").groupBy(*_TEXT, "shard").agg(F.count("*").alias("n"))
        # Ties are broken by hash, or else the first shards would attract more than the last.
        order = F.struct("n", F.xxhash64("text_hash", "shard"))
        target = (held.groupBy(*_TEXT).agg(F.max_by("shard", order).alias("target"), F.count("*").alias("places"),
                                           F.sum("n").alias("linked")).where("places > 1").drop("places"))
        wanted = {(r["shard"], r["target"]): r["n"] for r in
                  held.join(target, list(_TEXT)).where("shard != target").groupBy("shard", "target")
                  .agg(F.sum("n").alias("n")).collect()}
        if not wanted:
            break
        load, free = [0] * shards, [0] * shards
        for r in rows.groupBy("shard").agg(F.count("*").alias("n"), F.count_if(F.col("copies") == 1).alias("free")).collect():
            load[r["shard"]], free[r["shard"]] = r["n"], r["free"]
        flow, level = _accepted(wanted, load, free)
        mean = sum(load) / shards
        joins = _lookup([flow.get((i, j), 0.0) / wanted.get((i, j), 1) for i in range(shards) for j in range(shards)],
                        F.col("shard") * shards + F.col("target"))
        # Small groups move whole; those that matter to a shard's size move row by row.
        whole = F.col("linked") <= max(10, sum(load) // (shards * 20))
        draw = F.when(whole, _uniform(F.lit(k), *_TEXT)).otherwise(_uniform(F.lit(k), "row"))

        # Unlinked rows leave the shards that are now too full, for those with room in proportion to it.
        leaves = _lookup([min(1.0, max(0.0, level[i] - mean) / max(1, free[i])) for i in range(shards)], F.col("shard"))
        room = [max(0.0, mean - x) for x in level]
        spin, goal = _uniform(F.lit(k), F.lit("to"), "row") * sum(room), F.col("shard")
        for s in reversed(range(shards)):
            goal = F.when(spin < sum(room[:s + 1]), F.lit(s)).otherwise(goal)
        rows = rows.join(target, list(_TEXT), "left").withColumn(
            "shard", F.when(F.col("target").isNotNull() & (draw < joins), F.col("target"))
            .when((F.col("copies") == 1) & (_uniform(F.lit(k), "row") < leaves), goal)
            .otherwise(F.col("shard"))).drop("target", "linked").checkpoint(eager=True)
    return rows


def even_out(rows: DataFrame, shards: int) -> DataFrame:
    """Move as few rows as needed, unlinked ones first and then those of large groups, until shard counts differ by one at most."""
    load = {s: 0 for s in range(shards)} | {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    total = sum(load.values())
    surplus = {s: load[s] - (total // shards + (s < total % shards)) for s in load}
    if not any(surplus.values()):
        return rows
    over = F.get(F.array(*[F.lit(max(0, surplus[s])) for s in range(shards)]), F.col("shard"))
    # Propagation leaves a surplus of a few rows in a thousand; the rank filter keeps just those before the shuffle.
    most = max(surplus.values())
    place = F.row_number().over(Window.partitionBy("shard").orderBy(F.col("copies") > 1, F.desc("copies"), F.xxhash64("row"), "row"))
    leaving = (rows.where(over > 0).select("row", "shard", "copies")
               .withColumn("place", place).where(F.col("place") <= most).where(F.col("place") <= over))
    # Leaving rows are numbered through all shards and dealt to the shards with room in turn.
    before, number = 0, F.lit(0)
    for s in range(shards):
        if surplus[s] > 0:
            number = F.when(F.col("shard") == s, F.col("place") + before).otherwise(number)
            before += surplus[s]
    room, goal = 0, F.lit(None).cast("int")
    for s in range(shards):
        if surplus[s] < 0:
            goal = F.when((F.col("number") > room) & (F.col("number") <= room - surplus[s]), F.lit(s)).otherwise(goal)
            room -= surplus[s]
    moved = leaving.withColumn("number", number).select("row", goal.alias("goal"))
    return rows.join(moved, "row", "left").withColumn("shard", F.coalesce("goal", "shard")).drop("goal")


def number_slots(rows: DataFrame, rows_per_bucket: int = 100_000) -> DataFrame:
    """Add ``slot``, from 0 without gaps in each shard, counting buckets of rows instead of whole shards."""
    buckets = rows.count() // rows_per_bucket + 1
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
              .select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("row"))
    return (dealt.withColumn("place", place).join(starts, ["shard", "bucket"])
            .withColumn("slot", (F.col("start") + F.col("place") - 1).cast("long")).drop("bucket", "place", "start"))


def shard_documents(docs: DataFrame, shards: int = 8, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``docs``.

    Row counts of the shards differ by one at most (law ``rows``), so
    ``grown_shard`` is null. ``size`` is the text's UTF-8 bytes plus one; a null
    text counts as empty. Rows with null or repeated ids are rows like others.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                       (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("text_hash")).withColumn(
        "shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")).checkpoint(eager=True)
    repeated = rows.groupBy(*_TEXT).agg(F.count("*").alias("copies")).where("copies > 1")
    rows = rows.join(repeated, list(_TEXT), "left").fillna(1, "copies")
    placed = even_out(propagate(rows, shards), shards).checkpoint(eager=True)
    return number_slots(placed).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                       F.lit(None).cast("int").alias("grown_shard"))
