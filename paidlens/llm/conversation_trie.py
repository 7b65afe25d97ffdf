"""The prefix trie of conversations: how much they have in common, and where they part.

A node is a beginning that conversations share. What lies below a node is summed by centroid
decomposition: a component of the tree is split at the node that holds half of its weight, the total
from there down is added along the path from the centroid to the component's top, and the parts are
split in the same way. So even a chain of many turns takes few rounds.

The weight of a node is the number of turns that its conversations still have from there on, which
needs no sum over the tree. Spark cuts the forest where the weight falls below a power of 4,096.
Each component between two cuts fits a task, and its total moves on to the component above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paidlens.session import checkpoint_root

#: Components are cut at powers of two to this.
CUT_BITS = 12
#: Nodes in one task, from as many components as it takes.
TASK_NODES = 20_000
#: Ids of one end are put together in ranges of two to this.
ID_BITS = 10


def roll_up(parent: list[int], weight: list[int], values: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The sums of two ``values`` over the subtree of each node of a forest; tops have the parent -1.

    ``weight`` is that of the whole subtree, and never grows from a node to its child.
    """
    parent, weight = list(parent), list(weight)
    children: list[set[int]] = [set() for _ in parent]
    for node, above in enumerate(parent):
        if above >= 0:
            children[above].add(node)
    sums = [(0, 0)] * len(parent)
    tops = [node for node, above in enumerate(parent) if above < 0]
    while tops:
        top = centroid = tops.pop()
        while True:
            heavy = next((x for x in children[centroid] if 2 * weight[x] > weight[top]), None)
            if heavy is None:
                break
            centroid = heavy
        below, first, second = [centroid], 0, 0
        for node in below:  # grows while it is read
            below.extend(children[node])
            first, second = first + values[node][0], second + values[node][1]
        node, freed = centroid, weight[centroid]
        while node >= 0:
            sums[node] = (sums[node][0] + first, sums[node][1] + second)
            weight[node] -= freed
            node = parent[node]
        for node in children[centroid]:
            parent[node] = -1
            tops.append(node)
        children[centroid] = set()
        if centroid != top:
            children[parent[centroid]].discard(centroid)
            tops.append(top)
    return sums


def sum_components(rows: pd.DataFrame) -> pd.DataFrame:
    """``leaves`` and ``saved`` of each node summed over its subtree within its component."""
    place = {key: k for k, key in enumerate(zip(rows["conv_id"], rows["depth"]))}
    parent = [-1 if top else place[above, depth - 1]
              for top, above, depth in zip(rows["is_top"], rows["parent_conv_id"], rows["depth"])]
    sums = roll_up(parent, rows["weight"].tolist(), list(zip(rows["leaves"].tolist(), rows["saved"].tolist())))
    rows = rows[["conv_id", "depth"]].copy()
    rows["leaves"], rows["saved"] = zip(*sums)
    return rows


def hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the ids of each node, comma-joined; they come in order, in lists."""
    node = digest = None
    for rows in batches:
        done = []
        for conv_id, depth, ids in zip(rows["conv_id"], rows["depth"], rows["ids"]):
            if node == (conv_id, depth):
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (conv_id, depth), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])


def steps_of(turns: DataFrame) -> DataFrame:
    """Each turn's ``depth`` in its conversation, and hashes ``a`` and ``b`` of all turns up to it.

    Both are sums of bits over the turns so far, each hashed with its place. ``left`` counts the turns from here on.
    """
    order = Window.partitionBy("member").orderBy(F.asc_nulls_first("turn"), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = turns.withColumn("depth", F.row_number().over(order).cast("long"))
    return said.select(
        "member", "depth", F.length("text").cast("long").alias("n_chars"),
        (F.count("*").over(Window.partitionBy("member")) - F.col("depth") + 1).alias("left"),
        *(F.bit_xor(F.xxhash64(F.lit(seed), "depth", "role", "text")).over(so_far).alias(name)
          for seed, name in ((1, "a"), (2, "b"))))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, *, conversation: str = "conv_id",
                      turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the trie of conversations.

    A node is a different sequence of the first ``depth`` turns, each a role and a text; null counts as empty. The
    root has depth 0. ``conv_id`` is the least id of the ``n_convs`` conversations that begin so, and
    ``parent_conv_id`` that of the node above. ``n_leaves`` and ``saved_tokens`` are sums over the node and all below it:
    of nodes without children, and of characters that need no second copy. ``ends_sha256`` is over the ids, ascending and
    comma-joined, of the conversations that end there.

    Turns go by number, null first, and by role and text where it repeats; repeated rows are turns of their own.
    Rows without a conversation's id are in none. ``conversations`` lists ids of conversations that may have
    no turns. Other columns don't matter. Without any conversation there is no root. Beginnings are known by 128 bits.
    """
    checkpoint_root(turns.sparkSession)
    turns = turns.select(F.col(conversation).alias("member"), F.col(turn).alias("turn"),
                         F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    steps = steps_of(turns.where("member is not null")).checkpoint()
    members = steps.where("depth = 1").select("member", F.col("left").alias("n_turns"))
    if conversations is not None:
        listed = conversations.select(F.col(conversation).alias("member"), F.lit(0).cast("long").alias("n_turns"))
        members = members.union(listed.where("member is not null")).groupBy("member").agg(F.max("n_turns").alias("n_turns"))
    members = members.checkpoint()

    # every conversation's way through the nodes; a node's own row is that of its least conversation
    nodes = steps.groupBy("depth", "a", "b").agg(F.min("member").alias("conv_id"), F.count("*").alias("n_convs"),
                                                 F.sum("left").alias("weight"))
    level = F.expr(f"(length(bin(weight)) - 1) div {CUT_BITS}")
    down = Window.partitionBy("member").orderBy("depth")
    ways = (steps.join(nodes.withColumn("level", level), ["depth", "a", "b"])
            .withColumns({"parent_conv_id": F.lag("conv_id").over(down), "parent_level": F.lag("level").over(down)})
            .withColumn("is_top", ~F.col("level").eqNullSafe(F.col("parent_level"))))
    ways = (ways.withColumn("top", F.max(F.when(F.col("is_top"), F.struct("depth", "conv_id"))).over(down))
            .drop("a", "b", "parent_level").checkpoint())
    tree = ways.where("member = conv_id").drop("member", "left")

    least_id, n_convs = members.agg(F.min("member"), F.count("*")).first()
    tree = tree.withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(least_id).cast("long")))
    children = tree.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    tree = (tree.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
            .withColumns({"leaves": (F.col("n_children") == 0).cast("long"),
                          "saved": (F.col("n_convs") - 1) * F.col("n_chars")}).checkpoint())

    sums = arrived = None
    levels = tree.groupBy("level").agg(F.count("*").alias("n")).orderBy("level").collect()  # at most six
    for row in levels:
        part = tree.where(F.col("level") == row["level"])
        if arrived is not None:
            more = arrived.groupBy("conv_id", "depth").agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
            part = part.join(more, ["conv_id", "depth"], "left").withColumns({
                "leaves": F.col("leaves") + F.coalesce("l", F.lit(0)), "saved": F.col("saved") + F.coalesce("s", F.lit(0))})
        tasks = F.lit(8 + row["n"] // TASK_NODES)
        found = (part.select("conv_id", "depth", "parent_conv_id", "is_top", "weight", "leaves", "saved",
                             F.pmod(F.xxhash64("top"), tasks).alias("task"))
                 .groupBy("task").applyInPandas(sum_components, "conv_id long, depth long, leaves long, saved long").checkpoint())
        tops = (part.where("is_top").select("conv_id", "depth", "parent_conv_id").join(found, ["conv_id", "depth"])
                .select(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), "leaves", "saved"))
        sums = found if sums is None else sums.union(found)
        arrived = tops if arrived is None else arrived.union(tops)

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "leaves", "saved"]
    n_first = leaves = saved = 0
    if levels:
        n_first, leaves, saved = arrived.where("depth = 0").agg(F.count("*"), F.sum("leaves"), F.sum("saved")).first()
    root = [(least_id, 0, None, n_convs, n_first, leaves or 1, saved)] if n_convs else []
    result = tree.sparkSession.createDataFrame(root, ", ".join(f"{c} long" for c in columns))
    if levels:
        result = result.union(tree.drop("leaves", "saved").join(sums, ["conv_id", "depth"]).select(*columns))

    ends = ways.where("left = 1").select("conv_id", "depth", "member")
    silent = members.where("n_turns = 0").select(
        F.lit(least_id).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), "member")
    ends = (ends.union(silent).groupBy("conv_id", "depth", F.shiftright("member", ID_BITS).alias("range"))
            .agg(F.concat_ws(",", F.sort_array(F.collect_list("member")).cast("array<string>")).alias("ids"))
            .repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "range")
            .mapInPandas(hash_ids, "conv_id long, depth long, ends_sha256 string"))
    return (result.join(ends, ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
