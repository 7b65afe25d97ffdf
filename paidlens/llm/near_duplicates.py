"""Near-duplicate documents by weighted MinHash.

A document is a bag of five-word shingles. A shingle weighs its count times the mean inverse
document frequency of its words. Improved consistent weighted sampling draws samples from the
bag that two documents share with the probability of their weighted Jaccard similarity. Texts
that share a band of samples are a group, and the exact weighted Jaccard similarity of the whole
texts decides which of a group are linked. Linked documents form classes.

Equal texts are one node from the start, however many copies there are. Groups are compared in three
passes: each text within a part of its largest group; then one text of each class that is left in a group;
and last all texts of the groups that still hold several classes, if those are more than were compared.
A task gets whole texts of a group and reports only links that join classes, so nothing grows with
the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from paidlens.llm.rows import broadcast_if_few, written
from paidlens.llm.words import TextBlock, mix, text_blocks
from paidlens.session import checkpoint_root

SHINGLE_WORDS = 5
BANDS, BAND_SAMPLES = 16, 4
DRAWS = 1 << 16
#: Texts of about so many letters are compared at once.
CELL_LETTERS = 3_000_000
#: Links in one task when classes are joined.
TASK_LINKS = 500_000
#: Words in more documents than this share (5 %) weigh less, down to half; see ``common_words``.
COMMON_SHARE = float(np.exp(-3))


def draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of the sampler's random numbers: r and log c are from Gamma(2, 1), b is uniform."""
    uniform = [(mix(np.arange(DRAWS, dtype=np.uint64) + np.uint64((k + 1) << 32)) >> np.uint64(11)) / 2.0**53 + 2.0**-54
               for k in range(5)]
    r = -np.log(uniform[0] * uniform[1])
    return r.astype(np.float32), np.log(-np.log(uniform[2] * uniform[3])).astype(np.float32), uniform[4].astype(np.float32)


R, LOG_C, B = draws()
SALTS = mix(np.arange(1, BANDS * BAND_SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def short_hash(words: np.ndarray) -> np.ndarray:
    return words >> np.uint64(20)


def common_words(texts: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in over 5 % of the documents, sorted, and their weights.

    Counts every document. A word weighs 1 + min(3, log(documents / documents with it)) / 3,
    so all rarer words weigh 2. There are at most 20 times as many common words as a document
    has different words on average, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.zeros(0, np.uint64)]
            for block in text_blocks(batch.column(0), lower=True):
                document = np.cumsum(np.r_[0, np.diff(block.row) > 0]).astype(np.uint64)[:len(block.row)]
                lists.append(np.unique(short_hash(block.hashes()) << np.uint64(20) | document) >> np.uint64(20))
            word, n = np.unique(np.concatenate(lists), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(n)], ["word", "n"])

    total = texts.count()
    found = (texts.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .where(F.col("n") > COMMON_SHARE * total).toPandas())
    word = found["word"].to_numpy(np.uint64)
    order = np.argsort(word)
    weight = 1 + np.minimum(3, np.log(max(total, 1) / found["n"].to_numpy(float))) / 3
    return word[order], weight[order].astype(np.float32)


def shingles(block: TextBlock, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Row, hash and weight of each different shingle of each row, sorted by row and hash.

    A row of fewer than five words has one shingle of them all.
    """
    words, n = block.hashes(), len(block.row)
    if not n:
        return np.zeros(0, np.int64), words, np.zeros(0, np.float32)
    known, weights = common
    short = short_hash(words)
    at = np.minimum(np.searchsorted(known, short), max(len(known) - 1, 0))
    weight = np.where(known[at] == short, weights[at], np.float32(2)) if len(known) else np.full(n, 2, np.float32)
    size = np.bincount(block.row, minlength=block.rows)
    stop = np.cumsum(size)
    first = (stop - size)[block.row]
    start = np.flatnonzero((np.arange(n) + SHINGLE_WORDS <= stop[block.row]) | (np.arange(n) == first))
    shingle, mean, length = np.zeros(len(start), np.uint64), np.zeros(len(start), np.float32), np.zeros(len(start), np.int64)
    for k in range(SHINGLE_WORDS):
        inside = start + k < stop[block.row[start]]
        at = np.minimum(start + k, n - 1)
        shingle = np.where(inside, mix(shingle + words[at]), shingle)
        mean += np.where(inside, weight[at], 0)
        length += inside
    order = np.lexsort((shingle, block.row[start]))
    row, shingle, mean = block.row[start][order], shingle[order], (mean / length).astype(np.float32)[order]
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])])
    return row[new], shingle[new], mean[new] * np.diff(np.r_[new, len(row)]).astype(np.float32)


def samples(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The consistent weighted samples of each row that has shingles, one line per sample.

    The least value of the sampler's hash stands for the shingle that has it. Its three numbers are
    drawn by different bits, so that long texts, which use up each table, still differ.
    """
    starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    log_weight = np.log(weight)
    found = np.empty((len(SALTS), len(starts)), np.uint32)
    for k, salt in enumerate(SALTS):
        mixed = shingle * salt
        r, log_c, b = (table[(mixed >> np.uint64(shift)).astype(np.uint16)] for table, shift in ((R, 48), (LOG_C, 32), (B, 16)))
        value = log_c - r * (np.floor(log_weight / r + b) - b + 1)
        found[k] = np.minimum.reduceat(value, starts).view(np.uint32)
    return found


def band_keys(text: str, common: tuple[np.ndarray, np.ndarray]) -> Column:
    """Keys of the groups that each text belongs to; null for a text without words.

    There is one for each band.
    """

    @arrow_udf("array<bigint>")
    def keys(texts: pa.Array) -> pa.Array:
        lists: list = []
        for block in text_blocks(texts, lower=True):
            row, shingle, weight = shingles(block, common)
            out = [None] * block.rows
            if len(row):
                found = samples(row, shingle, weight).astype(np.uint64)
                bands = np.zeros((BANDS, found.shape[1]), np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None]
                for k in range(BAND_SAMPLES):
                    bands = mix(bands * np.uint64(31) + found[k::BAND_SAMPLES])
                for at, key in zip(np.unique(row), bands.view(np.int64).T.tolist()):
                    out[at] = key
            lists += out
        return pa.array(lists, pa.list_(pa.int64()))

    return keys(text)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it is linked to over any number of links.

    Takes columns ``a`` and ``b``. Every pass points nodes at the least neighbour of their
    neighbours, so long chains shrink by half; each pass is checkpointed.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    tasks = 4 + pairs.count() // TASK_LINKS  # every task leaves files behind, and there are many passes
    state, pairs = None, pairs.coalesce(tasks)
    while True:
        both = pairs.union(pairs.select(F.col("b"), F.col("a"))).coalesce(tasks)
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).coalesce(tasks)
        # every larger neighbour, and the node itself, now point at the least of the neighbourhood
        moved = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))).where("a != b").coalesce(tasks).distinct().coalesce(tasks))
        least = moved.groupBy("a").agg(F.min("b").alias("low")).coalesce(tasks)
        pairs = (moved.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))).where("a != b").coalesce(tasks).distinct()
                 .coalesce(tasks).checkpoint())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def place(groups: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``groups`` with the ``root`` of each node's class, which is the node itself if it has no links."""
    if roots is None:
        return groups.withColumn("root", F.col("node"))
    return groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def join_texts(texts: list[tuple[np.ndarray, np.ndarray]], group: np.ndarray, own: np.ndarray,
               threshold: float) -> list[tuple[int, int]]:
    """The links that join different groups among ``texts``, given as numbers of shingles and their weights.

    ``own`` is a table by shingle, all zero. A text of the first one's group needs no look of its own: any text that is
    still outside is compared with all others.
    """
    shingle, weight = (np.concatenate(part) for part in zip(*texts))
    starts = np.cumsum([0, *(len(s) for s, _ in texts[:-1])])
    total, links = np.add.reduceat(weight, starts), []
    for k, (mine, weights) in enumerate(texts):
        if (k and group[k] == group[0]) or (group == group[k]).all():
            continue
        own[mine] = weights
        shared = np.add.reduceat(np.minimum(own[shingle], weight), starts)
        own[mine] = 0
        for other in np.flatnonzero((shared >= threshold * (total[k] + total - shared)) & (group != group[k])):
            if group[other] != group[k]:
                links.append((k, other))
                group[group == group[other]] = group[k]
    return links


def joining_links(members: DataFrame, pool: DataFrame, common: tuple[np.ndarray, np.ndarray], threshold: float,
                  across: bool = True) -> DataFrame:
    """Links ``a`` and ``b`` between texts of different ``root`` that share a ``key``.

    ``members`` has ``key``, ``node``, ``root`` and ``letters``. Texts of a large group are dealt to shares of about
    half a cell; each pair of shares is compared, or each share only with itself unless ``across``.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        lists, at = [], 0
        for block in text_blocks(pa.array(rows["text"], pa.string()), lower=True):
            row, shingle, weight = shingles(block, common)
            lists.append((row + at, shingle, weight))
            at += block.rows
        row, shingle, weight = map(np.concatenate, zip(*lists))
        different, shingle = np.unique(shingle, return_inverse=True)
        cuts, own, found = np.searchsorted(row, np.arange(len(rows) + 1)), np.zeros(len(different)), []
        weight, cells = weight.astype(float), {}
        for k, places in enumerate(rows["cells"]):
            for place in places:
                cells.setdefault(place["cell"], []).append((k, place["root"]))
        nodes = rows["node"].to_numpy()
        for texts in cells.values():
            at, roots = np.array(texts).T
            if len(at) > 1:
                bags = [(shingle[cuts[k]:cuts[k + 1]], weight[cuts[k]:cuts[k + 1]]) for k in at]
                found += [(nodes[at[a]], nodes[at[b]]) for a, b in join_texts(bags, roots, own, threshold)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    sizes = members.groupBy("key").agg(F.expr(f"1 + sum(letters) div {CELL_LETTERS // 2}").alias("shares"))
    share = F.pmod(F.xxhash64("node"), F.col("shares"))
    others = F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)
    if across:  # a share meets all others, and is compared with itself on the way
        others = F.when(F.col("shares") == 1, others).otherwise(F.filter(others, lambda other: other != share))
    else:
        others = F.array(share)
    dealt = (members.join(sizes, "key").withColumn("share", share).withColumn("other", F.explode(others))
             .select("node", "root", "letters", F.xxhash64("key", F.least("share", "other"), F.greatest("share", "other")).alias("cell"))
             .transform(written))
    parts = 24 + (dealt.agg(F.sum("letters")).first()[0] or 0) // CELL_LETTERS
    sent = dealt.groupBy(F.pmod("cell", F.lit(parts)).alias("part"), "node").agg(F.collect_list(F.struct("cell", "root")).alias("cells"))
    return sent.join(pool, "node").groupBy("part").applyInPandas(compare, "a long, b long")


def mixed_groups(groups: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``groups`` that hold texts of several classes, with ``root``; of groups with equal texts only one."""
    placed = place(groups, roots)
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"),
                                      F.bit_xor(F.xxhash64("node")).alias("texts")).where("low != high")
    return placed.join(mixed.groupBy("n", "texts").agg(F.min("key").alias("key")).select("key"), "key").transform(written)


def near_duplicate_classes(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                           threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: its id, ``row_text``, ``class_id``, ``n_links`` and ``kept``.

    ``class_id`` is the least id of the documents that a chain of links joins, where a link is a
    weighted Jaccard similarity of ``threshold`` or more. ``n_links`` counts those links of the row's text
    by which its class was joined; others within a class are not looked for. ``kept`` marks the document that
    gives the class its id. Null, empty and blank texts have no shingles; each kind of them is a class only with its
    equals. Other columns don't matter. Texts are known by a 64-bit hash, so among n different ones n * n / 2**65 are
    mistaken for another.
    """
    checkpoint_root(docs.sparkSession)
    node = F.xxhash64(text)
    texts = docs.select(node.alias("node"), F.col(text).alias("text"))
    common = common_words(texts)
    # copies have the same keys: one row of them is enough, and no text is shuffled for it
    groups = texts.select("node", F.length("text").cast("long").alias("letters"), F.explode(band_keys("text", common)).alias("key"))
    groups = written(groups.distinct().withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1"))
    candidates = groups.select("node").distinct().checkpoint()
    pool = written(texts.join(broadcast_if_few(candidates), "node", "left_semi").dropDuplicates(["node"]))

    links = roots = None

    def join(members: DataFrame, across: bool = True) -> None:
        nonlocal links, roots
        found = joining_links(members, pool, common, threshold, across).select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
        links = found if links is None else links.union(found)
        roots = components(links)

    home = groups.groupBy("node", "letters").agg(F.max(F.struct("n", "key")).alias("largest"))
    join(home.select("node", "letters", "largest.key", F.col("node").alias("root")), across=False)
    groups = groups.drop("n")
    mixed = mixed_groups(groups, roots)
    join(mixed.groupBy("key", "root").agg(F.min(F.struct("node", "letters")).alias("one")).select("key", "root", "one.*"))
    mixed = mixed_groups(mixed.drop("root"), roots)
    several = mixed.groupBy("key").agg(F.count("*").alias("n"), F.countDistinct("root").alias("classes")).where("n > classes")
    join(mixed.join(several.select("key"), "key"))

    keyed = docs.select(F.col(id_column).alias("id"), node.alias("node"))
    counts = links.distinct().select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    keyed = (keyed.join(roots.join(counts, "node", "full"), "node", "left")
             .withColumns({"root": F.coalesce("root", "node"), "n_links": F.coalesce("n_links", F.lit(0).cast("long"))}))
    leads = keyed.groupBy("root").agg(F.min("id").alias("class_id"))
    return (keyed.join(leads, "root")
            .select(F.col("id").alias(id_column), F.col("node").alias("row_text"), "class_id", "n_links",
                    F.coalesce(F.col("id") == F.col("class_id"), F.col("class_id").isNull()).alias("kept")))
