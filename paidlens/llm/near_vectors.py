"""Near-duplicate embeddings, found by binary codes of randomly rotated vectors.

A rotation spreads a vector evenly over its axes, so the signs of its coordinates are a good code for
it: one bit per dimension and the cosine between the vector and its code, by which estimates are
corrected. The inner product of one vector with another's code, divided by that cosine, is an
unbiased estimate of the cosine of the two vectors. Only pairs whose bounds reach the threshold are
computed exactly, in double precision.

Pairs come from cells: vectors that, in one of 20 tables, are nearest to the same three axes of three
more rotations. Two vectors of 64 dimensions with a cosine of 0.98 miss each other in all tables once in
about 20,000 times, closer ones less often. Equal vectors are one node from the start. A large cell is dealt in
shares that meet pair by pair, and each task reports how many links a vector has and one link to its
component, so nothing grows with the number of pairs.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from paidlens.llm.near_duplicates import components
from paidlens.llm.rows import broadcast_if_few
from paidlens.session import checkpoint_root

TABLES, AXES = 20, 3
#: Vectors of a cell that are compared with as many others in one go.
SHARE = 1024
#: Vectors in one task, from as many cells as it takes.
TASK_ROWS = 20_000
#: Half-width of the confidence interval of an estimate, in standard deviations.
CONFIDENCE = 5.0


@cache
def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


@cache
def flips(dimensions: int) -> np.ndarray:
    """Random signs of the axes, one line for each further rotation."""
    return np.random.default_rng(-dimensions % 2**32).choice([-1.0, 1.0], size=(TABLES * AXES, dimensions))


def rotated(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, rotated."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1])


def binary_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated vectors as packed bits, and the cosine between each vector and its code."""
    turned = rotated(vectors)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def nearest_axes(vectors: np.ndarray) -> np.ndarray:
    """For each vector and table, the numbers of its nearest axes as one number."""
    dimensions, keys = vectors.shape[1], np.zeros((len(vectors), TABLES), np.int64)
    scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for k, signs in enumerate(flips(dimensions)):
        turned = (scaled * signs) @ rotation(dimensions)
        axis = np.abs(turned).argmax(1)
        positive = np.take_along_axis(turned, axis[:, None], 1)[:, 0] > 0
        keys[:, k // AXES] = keys[:, k // AXES] * 2 * dimensions + 2 * axis + positive
    return keys


def signature(embedding: str | Column) -> Column:
    """``code``, ``factor`` and the ``axes`` of each vector."""

    @arrow_udf("struct<code: binary, factor: double, axes: array<bigint>>")
    def sign(column: pa.Array) -> pa.Array:
        sizes = np.array([len(v) for v in column])
        out: list = [None] * len(sizes)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            vectors = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)
            codes, factors = binary_codes(vectors)
            for row, code, factor, axes in zip(rows, codes, factors.tolist(), nearest_axes(vectors).tolist()):
                out[row] = {"code": code.tobytes(), "factor": factor, "axes": axes}
        return pa.array(out, pa.struct([("code", pa.binary()), ("factor", pa.float64()), ("axes", pa.list_(pa.int64()))]))

    return sign(embedding)


def hopeful(turned: np.ndarray, codes: np.ndarray, factors: np.ndarray, own: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the cosine of each vector of ``turned`` with each coded one may reach ``threshold``.

    ``own`` is the factor of each vector of ``turned``. Two bounds must allow it: the confidence interval of the
    estimate, and the angle at a code between two vectors, which is certain.
    """
    size = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size) * 2.0 - 1
    with_code = turned @ signs.T / np.sqrt(size)
    off = np.sqrt(np.maximum(0, 1 - factors**2))
    likely = (with_code + CONFIDENCE * off / np.sqrt(max(size - 1, 1))) / factors
    certain = factors * with_code + off * np.sqrt(np.maximum(0, 1 - with_code**2))
    return (np.minimum(likely, certain) >= threshold - 1e-9) | (with_code >= factors)


def compare_cell(rows: pd.DataFrame, threshold: float) -> list[tuple[int, int, int]]:
    """Node, a node of its component and the number of vectors linked, for the linked ones of a cell.

    The cell's first share is compared with its last; where there is only one, with itself. A pair that
    met in an earlier table was counted there.
    """
    share = rows["share"].to_numpy()
    left, right = np.flatnonzero(share == share.min()), np.flatnonzero(share == share.max())
    vectors = np.stack(rows["embedding"]).astype(float)
    axes, nodes, copies = np.stack(rows["axes"]), rows["node"].to_numpy(), rows["copies"].to_numpy()
    codes = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
    factors, lengths, table = rows["factor"].to_numpy(), np.linalg.norm(vectors, axis=1), rows["place"].iloc[0]
    maybe = hopeful(rotated(vectors[left]), codes[right], factors[right], factors[left], threshold)
    n_links, group = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for k, row in enumerate(left):
        others = right[maybe[k]]
        if share[row] == share.max():
            others = others[others > row]
        others = others[vectors[others] @ vectors[row] >= threshold * lengths[others] * lengths[row]]
        others = others[~(axes[others, :table] == axes[row, :table]).any(1)]
        if len(others):
            n_links[row] += copies[others].sum()
            n_links[others] += copies[row]
            joined = np.append(group[others], group[row])
            group[np.isin(group, joined)] = joined.min()
    linked = np.flatnonzero(n_links)
    return list(zip(nodes[linked].tolist(), nodes[group[linked]].tolist(), n_links[linked].tolist()))


def comparable(label: str, embedding: str) -> Column:
    """Whether a row has a label and a vector with a direction."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(label).isNotNull() & finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def near_vector_classes(vectors: DataFrame, *, id_column: str = "vec_id", label: str = "label",
                        embedding: str = "embedding", threshold: float = 0.98) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label and size are linked if their cosine is ``threshold`` or more. ``component_id`` is the
    least id that links lead to, and ``kept`` marks the row that has it. A row without a label, or whose vector is
    null, empty, zero or not finite, has no links. Repeated rows count as vectors of their own; where one
    id has several vectors, each has its own row. Other columns don't matter. Equal vectors are known by a 64-bit hash.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label).alias("label"), F.col(embedding).alias("embedding"))
    usable = comparable("label", "embedding")
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("label", "embedding")))
    copies = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("least_id"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding"))
    nodes = copies.withColumn("s", signature("embedding")).select(*copies.columns, "s.*").checkpoint()

    # cells of two nodes or more; the larger ones in shares, each pair of which is a cell
    places = nodes.select("node", "label", F.size("embedding").alias("size"), F.posexplode("axes").alias("place", "axis"))
    places = places.select("node", "place", F.xxhash64("label", "size", "place", "axis").alias("cell"))
    shared = places.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    shares = F.expr(f"(n + {SHARE - 1}) div {SHARE}")
    dealt = (places.join(broadcast_if_few(shared), "cell").withColumn("shares", shares)
             .withColumn("share", F.expr("pmod(xxhash64(node, place), shares)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
             .select("node", "place", "share", F.xxhash64("cell", F.least("share", "other"), F.greatest("share", "other"))
                     .alias("cell")).checkpoint())
    parts = 64 + dealt.count() // TASK_ROWS

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        found = [link for _, cell in part.groupby("cell") if len(cell) > 1 for link in compare_cell(cell, threshold)]
        return pd.DataFrame(found, columns=["node", "other", "n_links"], dtype="int64")

    links = (dealt.join(nodes.drop("label", "least_id"), "node").withColumn("part", F.pmod("cell", F.lit(parts)))
             .groupBy("part").applyInPandas(compare, "node long, other long, n_links long").checkpoint())
    roots = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    placed = (nodes.select("node", "copies", "least_id").join(roots, "node", "left").join(counts, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    least = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    placed = placed.join(least, "root").select(
        "node", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.select("id", "node").join(placed, "node", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col(id_column))))
