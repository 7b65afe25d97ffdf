"""A manifest of a dataset: one hash for all rows, and for each row the proof that it is part of it.

The rows of a group are the leaves of a tree in which every three neighbours, as text, hash to the
node above them; the groups' tops form one more tree. Trees are built by time-forward processing.
Nodes are visited in the order of their labels, children first, and send their digests ahead to
their parents through a priority queue. A second sweep in reverse order sends every child the rest
of its proof. Labels sort by the last leaf below a node, so a queue holds a few digests per level.

Spark sorts the nodes and hands out blocks of 729 neighbours, which climb six levels; the tops of
the blocks are the leaves of the next pass. So one group with most of the rows is still spread over
many tasks, and the number of passes grows with the logarithm of the largest group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paidlens.llm.rows import broadcast_if_few
from paidlens.session import checkpoint_root

FAN, LEVELS = 3, 6
BLOCK = FAN**LEVELS
#: Stands for the digest from below in a step of a proof.
HERE = "*"
LABEL = ["tree", "block", "last", "level"]


def row_digest(columns: Iterable[str]) -> Column:
    """SHA-256 of a row, in lower-case hex. Each value goes in as its bytes in UTF-8, their number and
    a colon before them, and null as ``-``."""
    parts = [F.coalesce(F.concat(F.octet_length(F.col(c).cast("string")).cast("string"), F.lit(":"),
                                 F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, step: F.sha2(F.replace(step, F.lit(HERE), digest), 256))


def proof_siblings(proof: str | Column = "proof") -> Column:
    """All digests of a proof, one after another, from the leaf's siblings up."""
    return F.replace(F.concat_ws("", proof), F.lit(HERE), F.lit(""))


def last_below(node: int, level: int) -> int:
    return (node + 1) * FAN**level - 1


def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes above the given ones, which come in order: ``run`` holds the digests that a node is made of.

    The top of each block comes once more with level -1 and its own digest as ``run``.
    """
    queue: list[tuple] = []  # label of the receiver, sender, digest, levels of its block

    def visit(until: tuple) -> Iterator[tuple]:
        while queue and queue[0][0] < until:
            label, _, digest, height = heappop(queue)
            tree, block, last, level = label
            run = digest
            while queue and queue[0][0] == label:
                run += heappop(queue)[2]
            if level:
                yield (*label, run)
                digest = hashlib.sha256(run.encode()).hexdigest()
            if level == height:
                yield tree, block, last, -1, digest
            else:
                above = last_below(last // FAN**(level + 1), level + 1)
                heappush(queue, ((tree, block, above, level + 1), last, digest, height))

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)],
                                          [*LABEL, "run"])

    for rows in batches:
        found = []
        for tree, block, last, height, digest in zip(*(c.to_pylist() for c in rows.columns)):
            heappush(queue, ((tree, block, last, 0), last, digest, height))
            found += visit((tree, block, last, 1))
        yield batch(found)
    yield batch(list(visit((float("inf"),))))


def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The given leaves with their proofs. Nodes come in reverse order, after what is known of their block."""
    queue: list[tuple] = []  # label of the receiver, rest of its proof
    for rows in batches:
        proofs, columns = [], [rows.column(c).to_pylist() for c in (*LABEL, "run", "proof")]
        for tree, block, last, level, run, proof in zip(*columns):
            if proof is not None:  # the rest of the proof of the block's top, whose level is under "run"
                heappush(queue, ((tree, block, -last, -int(run)), proof))
                continue
            label, rest = heappop(queue)
            if label != (tree, block, -last, -level):
                raise ValueError(f"no proof arrived for node {(tree, block, last, level)}")
            if level == 0:
                proofs.append(rest)
                continue
            first = FAN * (last // FAN**level)
            for at in range(0, len(run), 64):
                child = last_below(first + at // 64, level - 1)
                heappush(queue, ((tree, block, -child, 1 - level), [run[:at] + HERE + run[at + 64:], *rest]))
        leaves = rows.filter(pc.and_(pc.equal(rows.column("level"), 0), pc.is_null(rows.column("proof"))))
        at = leaves.schema.get_field_index("proof")
        yield leaves.set_column(at, leaves.schema.field(at), pa.array(proofs, pa.list_(pa.string())))


def numbered(rows: DataFrame, group: Column, order: list[str]) -> DataFrame:
    """``rows`` with ``tree``, a number per group in the order of groups, ``at`` within the group, and its ``size``.

    Rows are sorted by ranges, so no task needs all of a group.
    """
    rows = rows.withColumn("group_key", group)
    ranged = (rows.repartitionByRange("group_key", *order).sortWithinPartitions("group_key", *order)
              .withColumn("line", F.monotonically_increasing_id()).withColumn("share", F.shiftright("line", 33)).checkpoint())
    runs = ranged.groupBy("share", "group_key").agg(F.count("*").alias("n"), F.min("line").alias("first"))
    runs = runs.select("share", F.col("group_key").alias("run_key"),
                       F.expr("min(first) OVER (PARTITION BY group_key)").alias("tree"),
                       F.expr("sum(n) OVER (PARTITION BY group_key)").alias("size"),
                       F.expr("sum(n) OVER (PARTITION BY group_key ORDER BY share) - n - first").alias("shift")).checkpoint()
    same = (ranged["share"] == runs["share"]) & ranged["group_key"].eqNullSafe(runs["run_key"])
    return (ranged.join(broadcast_if_few(runs), same)
            .select(*[ranged[c] for c in rows.columns], "tree", (F.col("line") + F.col("shift")).alias("at"), "size")
            .drop("group_key"))


def levels_to_climb() -> Column:
    return sum((F.col("size") > FAN**k).cast("int") for k in range(LEVELS))


class Forest:
    """Trees over ``leaves``: rows of ``tree``, ``at``, ``size``, ``digest`` and any columns to keep."""

    def __init__(self, leaves: DataFrame):
        self.passes: list[tuple[DataFrame, DataFrame]] = []
        nodes = leaves
        while True:
            blocks = nodes.withColumn("block", F.expr(f"at div {BLOCK}"))
            runs = (blocks.select("tree", "block", F.col("at").alias("last"), levels_to_climb().alias("height"), "digest")
                    .repartition("tree", "block").sortWithinPartitions("tree", "block", "last")
                    .mapInArrow(climb, "tree long, block long, last long, level int, run string").checkpoint())
            self.passes.append((blocks, runs))
            tops = runs.where("level = -1").select("tree", F.col("block").alias("at"), F.col("run").alias("digest"))
            if not nodes.where(f"size > {BLOCK}").limit(1).count():
                self.tops = tops.select("tree", "digest")
                return
            sizes = blocks.where(f"at % {BLOCK} = 0").select(
                "tree", F.col("block").alias("at"), F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"))
            nodes = tops.join(sizes, ["tree", "at"]).checkpoint()

    def prove(self, above: DataFrame) -> DataFrame:
        """The leaves with ``proof``, given that of each tree's top: ``tree`` and ``proof``."""
        rest = above.withColumn("block", F.lit(0).cast("long"))
        for blocks, runs in reversed(self.passes):
            # the top of a block is its node of the highest level
            tops = runs.where("level = -1").select("tree", "block", "last")
            heights = blocks.where(f"at % {BLOCK} = 0").select("tree", "block", levels_to_climb().alias("height"))
            told = (rest.join(tops, ["tree", "block"]).join(heights, ["tree", "block"])
                    .select("tree", "block", "last", F.lit(LEVELS + 1).alias("level"),
                            F.col("height").cast("string").alias("run"), "proof"))
            known = (blocks.withColumnsRenamed({"at": "last"}).withColumn("level", F.lit(0))
                     .unionByName(runs.where("level > 0"), allowMissingColumns=True)
                     .unionByName(told, allowMissingColumns=True))
            schema = known.schema
            proven = (known.repartition("tree", "block")
                      .sortWithinPartitions("tree", "block", F.desc("last"), F.desc("level")).mapInArrow(descend, schema))
            rest = proven.select("tree", F.col("last").alias("block"), "proof")
        return proven.drop("block", "last", "level", "run", "size", "digest")


def prove_rows(rows: DataFrame, *, group: str = "source", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``.

    ``leaf`` holds each row's digest in hex. Leaves go by ``order`` within a group, null first, and by digest
    where it repeats; repeated rows are leaves of their own. Groups go by their UTF-8 bytes, null first.
    A proof lists the runs of digests that hash to the nodes from the leaf up to the root, with ``*`` in the
    place of what comes from below; a leaf without any siblings has an empty proof. Other columns stay,
    but those named like the three new ones are replaced. No rows give no rows.
    """
    checkpoint_root(rows.sparkSession)
    kept = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                       F.col(leaf).alias("digest"), F.col(order).alias("order")).checkpoint()
    forest = Forest(numbered(kept, F.col(f"row.{group}"), ["order", "digest"]).drop("order"))
    subroots = forest.tops.withColumn("subtree", F.col("tree")).withColumnRenamed("digest", "subroot")
    subroots = subroots.drop("tree").withColumn("digest", F.col("subroot"))
    crown = Forest(numbered(subroots, F.lit(0), ["subtree"]))
    above = crown.prove(crown.tops.select("tree", F.array().cast("array<string>").alias("proof")))
    above = above.select(F.col("subtree").alias("tree"), "subroot", "proof").checkpoint()
    proven = forest.prove(above.select("tree", "proof"))
    root = crown.tops.first()
    return (proven.join(broadcast_if_few(above.select("tree", "subroot")), "tree")
            .select(*[F.col(f"row.`{c}`") for c in rows.columns if c not in ("subroot", "root", "proof")],
                    "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), "proof"))
