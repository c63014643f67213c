"""Sharding by balanced label propagation.

Documents that share a link (here: equal texts) pull each other into the same
shard. Rows of one link that started in the same shard are one cell, so a link
has at most as many cells as there are shards, however many documents it
joins. In each round the cells of every link wish for the shard where most of
their neighbours are, among those with room for them. Each shard takes the
largest links first, up to its quota; the others choose again in the next
round, before smaller ones fill the shards. A link that no shard has room for
is cut into parts, which go on as links of their own. At the end single rows
fill the shards to equal counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.llm.tables import running_sums, stored, unit_hash

#: Sizes of links are told apart by powers of two, of which a long has fewer than this.
MAGNITUDES = 64


def _by_room(key: Column, room: list[int]) -> Column:
    """A shard for a number from 0 up to 1, as often as it has room."""
    total = max(1, sum(room))
    ends = F.lit([sum(room[:s + 1]) / total for s in range(len(room) - 1)]).cast("array<double>")
    return F.size(F.filter(ends, lambda end: end <= key))


def _wishes(cells: DataFrame, room: list[int], turn: int) -> DataFrame:
    """The shard that each link, or part of one, wishes for: null if none has room for it.

    That is the shard with most of its rows; if those are full, any other, by room.
    """
    room_in = F.lit(room).cast("array<bigint>")
    emptiest = max(range(len(room)), key=lambda s: room[s])
    tie, key = F.xxhash64("link", "start"), unit_hash("link", "part", F.lit(turn))
    near = F.array_max(F.filter("cells", lambda c: F.get(room_in, c.start) >= F.col("size"))).start
    other = _by_room(F.col("key"), room)
    wish = F.when(F.col("size") <= room[emptiest], F.coalesce(
        near, F.when(F.get(room_in, other) >= F.col("size"), other), F.lit(emptiest)))
    return (cells.groupBy("link", "width", "part")
            .agg(F.sum("n").alias("size"), F.avg("n").alias("cell_size"), F.collect_list(F.struct("n", tie.alias("tie"), "start")).alias("cells"))
            .withColumn("key", key).withColumn("wish", wish).drop("cells")
            .withColumn("queue", F.coalesce(F.col("wish") * MAGNITUDES + F.floor(F.log2("size")), F.lit(-1))))


def _quotas(demand: dict[int, int], room: list[int]) -> list[int]:
    """How many rows each shard takes from each of its queues.

    The largest links come first in all shards. Once some of them have to
    choose again, smaller ones wait, so that they don't fill the last gaps.
    """
    left, quotas = list(room), [0] * (len(room) * MAGNITUDES)
    for magnitude in reversed(range(MAGNITUDES)):
        full = False
        for shard in range(len(room)):
            queue = shard * MAGNITUDES + magnitude
            quotas[queue], wanted = left[shard], demand.get(queue, 0)
            full |= wanted > left[shard]
            left[shard] -= min(wanted, left[shard])
        if full:
            break
    return quotas


def _width(room: int) -> Column:
    """How many cells of a link fit in a shard, by their average size."""
    return F.greatest(F.lit(1), F.floor(F.lit(room) / F.col("cell_size")).cast("int"))


def propagate(cells: DataFrame, shards: int, capacity: int, rounds: int | None = None) -> DataFrame:
    """Move cells (link, start, n) to their neighbours; returns link, start and ``moved``, the new shard.

    No shard takes more than ``capacity`` rows. Rounds end when no link waits
    for a shard any more, or after ``rounds``. Cells without a place are left out.
    """
    part, link = F.floor(F.col("start") / F.col("width")), Window.partitionBy("link")
    waiting = (cells.withColumn("cell_size", F.avg("n").over(link))
               .withColumn("width", F.when(F.sum("n").over(link) <= capacity, shards).otherwise(_width(capacity)))
               .withColumn("part", part).drop("cell_size"))
    room, settled, turn = [capacity] * shards, [cells.select("link", "start", F.lit(0).alias("moved")).limit(0)], 0
    while turn != rounds:
        wishes = stored(_wishes(waiting, room, turn), "sharding")
        queues = wishes.groupBy("queue").agg(F.sum("size").alias("size"), F.count("*").alias("links")).collect()
        if not queues:  # at most one row per shard and magnitude
            break
        quotas = F.lit(_quotas({r["queue"]: r["size"] for r in queues}, room)).cast("array<bigint>")
        takes = F.col("before") + F.col("size") <= F.get(quotas, F.col("queue").cast("int"))
        # Only what fits nowhere is cut; a single cell that fits nowhere stays where it is.
        cut = F.when(F.col("width") > 1, F.least(F.col("width") - 1, _width(max(room))))
        decided = (running_sums(wishes, "queue", "size", ["key", "link", "part"], sum(r["links"] for r in queues))
                   .select("link", "width", "part", F.when(takes, F.col("wish")).alias("moved"),
                           F.when(F.col("wish").isNull(), cut).otherwise(F.col("width")).alias("next_width")))
        cells = stored(waiting.join(decided, ["link", "width", "part"])
                       .select("link", "start", "n", F.col("next_width").alias("width"), "moved")
                       .withColumn("part", part), "sharding")
        for r in cells.where("moved is not null").groupBy("moved").agg(F.sum("n").alias("n")).collect():  # one per shard
            room[r["moved"]] -= r["n"]
        settled.append(cells.where("moved is not null").select("link", "start", "moved"))
        waiting = cells.where("moved is null and width is not null").drop("moved")
        turn += 1
    return reduce(DataFrame.unionAll, settled)


def balanced_shards(nodes: DataFrame, shards: int, rounds: int | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with doc_id and link.

    Shards hold equally many rows, give or take one; slots count from 0
    without gaps. Rows with equal ``link`` are neighbours; a null link has
    none. Repeated rows are placed one by one, and an empty table stays empty.
    Other columns are carried along, except for names used here (``start``,
    ``shard``, ``slot``, ``moved``, ``place``, ``one``, ``before``): those are replaced.
    """
    nodes = stored(nodes.drop("start", "shard", "slot", "moved", "place", "one", "before")
                   .withColumn("start", F.floor(unit_hash("doc_id", F.lit("start")) * shards).cast("int")), "sharding")
    total = nodes.count()
    cells = (nodes.where("link is not null").groupBy("link", "start").agg(F.count("*").alias("n"))
             .withColumn("members", F.sum("n").over(Window.partitionBy("link"))).where("members > 1").drop("members"))
    moved = propagate(stored(cells, "sharding"), shards, total // shards, rounds)

    # Rows with neighbours come first in a shard, so that single rows leave a shard that is too full.
    linked = F.col("moved").isNotNull()
    placed = (nodes.join(moved, ["link", "start"], "left")
              .withColumn("shard", F.coalesce("moved", "start")).withColumn("one", F.lit(1))
              .withColumn("place", (unit_hash("doc_id") + F.when(linked, 0.0).otherwise(1.0)) / 2))
    final = [0] * shards
    for r in placed.groupBy("shard").count().collect():  # one row per shard
        final[r["shard"]] = r["count"]
    fullest = sorted(range(shards), key=lambda s: -final[s])
    quota = [total // shards + (fullest.index(s) < total % shards) for s in range(shards)]
    surplus_start, free_start = [], []
    for s in range(shards + 1):
        surplus_start.append(sum(max(0, final[i] - quota[i]) for i in range(s)))
        free_start.append(sum(max(0, quota[i] - final[i]) for i in range(s)))

    def of(values: list[int], shard):
        return F.element_at(F.lit(values).cast("array<bigint>"), shard + 1)

    shard, rank = F.col("shard"), F.col("before")
    surplus = of(surplus_start, shard) + rank - of(quota, shard)
    refuge = F.size(F.filter(F.lit(free_start[1:]).cast("array<bigint>"), lambda end: end <= F.col("surplus")))
    return (running_sums(placed, "shard", "one", ["place", "doc_id"], total)
            .withColumn("surplus", F.when(rank >= of(quota, shard), surplus))
            .withColumn("refuge", F.when(F.col("surplus").isNotNull(), refuge))
            .withColumn("slot", F.when(F.col("refuge").isNull(), rank)
                        .otherwise(of(final, F.col("refuge")) + F.col("surplus") - of(free_start, F.col("refuge"))))
            .withColumn("shard", F.coalesce("refuge", "shard"))
            .drop("start", "moved", "one", "place", "before", "surplus", "refuge"))
