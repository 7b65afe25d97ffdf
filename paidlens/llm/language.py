"""Language identification that weighs a text against what its page and host say.

Four kinds of evidence are fused by Bayes' rule, all of them log scores per language:

* the text: letter trigrams under one trained profile per language, and under a flat
  profile that stands for every other language ("und");
* the declared markup language, by how often that declaration comes with each language;
* the address suffix, in the same way;
* the host's prior: the languages of its other texts, smoothed towards its parent domain
  and that towards the whole corpus.

The last three are counted over all rows by grouped aggregation. A row without one of them
(null or blank) is judged on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from paidlens.llm.words import text_blocks
from paidlens.session import checkpoint_root

OTHER = "und"
BUCKETS = 1 << 16
#: Letters of a text lower-cased; all other ASCII characters count as a blank.
LETTERS = np.where((np.arange(256) >= 128) | ((np.arange(256) | 32) >= 97) & ((np.arange(256) | 32) <= 122),
                   np.arange(256), 32).astype(np.uint32)


def trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For blocks of rows: the row and bucket of each letter trigram, and the number of rows."""
    for block in text_blocks(texts, lower=True):
        code = LETTERS[block.data]
        triple = (code[:-2] << 16) | (code[1:-1] << 8) | code[2:] if len(code) > 2 else code[:0]
        row = np.repeat(np.arange(block.rows), np.diff(block.offsets))
        solid = (code[1:-1] != 32) & (row[:-2] == row[2:]) if len(code) > 2 else triple > 0
        mixed = (triple[solid] * np.uint32(2654435761)) >> np.uint32(16)
        yield row[:-2][solid] if len(code) > 2 else row[:0], mixed, block.rows


def train_profiles(docs: DataFrame, text: str, language: str, languages: list[str],
                   max_rows: int = 20_000) -> np.ndarray:
    """Log probabilities of the trigram buckets: a row per language, then the flat profile.

    Fits on about ``max_rows`` labelled rows, chosen by a hash of their text; each task sums
    its own counts, so the driver gets one row of counts per language and task of the sample.
    """
    labelled = docs.where(F.col(language).isin(languages)).select(text, language)
    share = max_rows / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < int(share * 1e6) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {name: np.zeros(BUCKETS, np.int64) for name in languages}
        for batch in batches:
            names = np.asarray(batch.column(1).to_pylist())
            for name in set(names):
                for _, bucket, _ in trigrams(batch.column(0).filter(pa.array(names == name))):
                    totals[name] += np.bincount(bucket, minlength=BUCKETS)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int64()),
                 pa.array(total[seen], pa.int64())], ["name", "bucket", "n"])

    counts = np.zeros((len(languages), BUCKETS))
    summed = (labelled.mapInArrow(count, "name string, bucket long, n long")
              .groupBy("name", "bucket").agg(F.sum("n").alias("n")))  # 65,536 rows a language at most
    for name, bucket, n in summed.toPandas().itertuples(index=False):
        counts[languages.index(name), bucket] = n
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    flat = np.full((1, BUCKETS), 1 / BUCKETS)
    return np.log(np.vstack([0.9 * shares + 0.1 * flat, flat])).astype(np.float32)


def text_scores(text: str | Column, profiles: np.ndarray) -> Column:
    """Log likelihood of the text per language, and of no known one last.

    Trigrams overlap, so each counts for a third. A text without letters scores 0 throughout.
    """

    @arrow_udf("array<float>")
    def scores(texts: pa.Array) -> pa.Array:
        found = [np.stack([np.bincount(row, profile[bucket], rows) for profile in profiles], axis=1) / 3
                 for row, bucket, rows in trigrams(texts)]
        table = np.concatenate(found) if found else np.zeros((0, len(profiles)))
        offsets = np.arange(0, table.size + 1, len(profiles), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(table.ravel(), pa.float32()))

    return scores(text)


def host_chain(url: Column) -> tuple[Column, Column, Column]:
    """Host, parent domain (the last two labels) and suffix (the last) of an address."""
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1))
    return host, F.substring_index(host, ".", -2), F.substring_index(host, ".", -1)


def normalise(scores: Column) -> Column:
    """Log scores as probabilities that sum to one."""
    top = F.array_max(scores)
    risen = F.transform(scores, lambda x: F.exp(x - top))
    total = F.aggregate(risen, F.lit(0.0), lambda a, x: a + x)
    return F.transform(risen, lambda x: x / total)


def language_shares(scored: DataFrame, key: str, corpus: list[float], weight: float,
                    parent: DataFrame | None = None, up: str | None = None) -> DataFrame:
    """Per key, the share of each language among its rows, smoothed by ``weight`` rows that are
    divided like those of the key's parent, or like the corpus."""
    sums = F.array(*(F.sum(F.col("p")[i]) for i in range(len(corpus))))
    table = scored.where(F.col(key) != "").groupBy(key).agg(
        sums.alias("n"), *([F.first(up).alias(up)] if up else []))
    above = F.array(*map(F.lit, corpus))
    if parent is not None:
        table, above = table.join(parent, up, "left"), F.coalesce(f"{up}_share", above)
    total = F.aggregate("n", F.lit(0.0), lambda a, x: a + x)
    share = F.zip_with("n", above, lambda n, a: (n + weight * a) / (total + weight))
    return table.select(key, share.alias(f"{key}_share"))


def identify_languages(docs: DataFrame, profiles: np.ndarray, languages: list[str], *,
                       key: list[str], text: str = "text", declared: str | None = None,
                       host: Column | None = None, domain: Column | None = None,
                       suffix: Column | None = None, min_probability: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: the key columns, ``language``, ``probability``,
    ``text_language``, ``declared``, and ``kept``.

    ``kept`` is false if the text has no letters, if no known language is likelier than
    "und", or if the best one is less likely than ``min_probability``.
    """
    names, size, blank = [*languages, OTHER], len(languages) + 1, F.lit("")
    given = {"declared": F.lower(F.regexp_extract(F.col(declared), "^[A-Za-z]{2,3}(?![A-Za-z])", 0))
             if declared else None, "suffix": suffix, "domain": domain, "host": host}
    given = {name: column for name, column in given.items() if column is not None}
    checkpoint_root(docs.sparkSession)
    scored = docs.select(*key, *(F.coalesce(c, blank).alias(name) for name, c in given.items()),
                         text_scores(text, profiles).alias("scores"))
    scored = scored.withColumn("p", normalise(F.col("scores"))).checkpoint()

    lettered = F.exists("scores", lambda x: x != 0)
    told = scored.where(lettered)
    sums = told.agg(*(F.sum(F.col("p")[i]) for i in range(size))).first()
    corpus = [((x or 0) + 1) / (sum(y or 0 for y in sums) + size) for x in sums]
    for name, weight in (("declared", 1), ("suffix", 20)):
        if name in given:
            scored = scored.join(language_shares(told, name, corpus, weight), name, "left")
    if host is not None:
        parent = language_shares(told, "domain", corpus, 10) if domain is not None else None
        hosts = language_shares(told, "host", corpus, 5, parent, "domain" if domain is not None else None)
        scored = scored.join(hosts, "host", "left")

    def weigh(i: int) -> Column:
        usual = F.log(F.lit(corpus[i]))
        prior = F.coalesce(F.log(F.col("host_share")[i]), usual) if "host" in given else usual
        other = [F.coalesce(F.log(F.col(f"{name}_share")[i]) - usual, F.lit(0.0))
                 for name in ("declared", "suffix") if name in given]
        return sum(other, F.col("scores")[i] + prior)

    def best(p: Column) -> Column:
        return F.when(lettered, F.element_at(F.array(*map(F.lit, names)),
                                             F.array_position(p, F.array_max(p)).cast("int"))).otherwise(OTHER)

    fused = scored.withColumn("fused", normalise(F.array(*map(weigh, range(size)))))
    return fused.select(
        *key, best(F.col("fused")).alias("language"), F.array_max("fused").alias("probability"),
        best(F.col("p")).alias("text_language"),
        (F.nullif("declared", blank) if declared else F.lit(None).cast("string")).alias("declared"),
    ).withColumn("kept", (F.col("language") != OTHER) & (F.col("probability") >= min_probability))
