"""Quality grades for documents by ordinal regression on hashed words.

One weight per hashed word moves a document along a single scale of quality, and ordered
thresholds cut that scale into grades (a cumulative-link model). It gives the expected grade and
the chance of the best grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from paidlens.llm.words import hash_spans, mix, text_blocks

FEATURE_BITS = 20
PREFIX_BYTES = (4, 6)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For blocks of rows: row and number of each different feature of the row, and how many rows.

    Runs of letters and digits and runs of other characters are words of their own. Features are
    whole words and their first four and six bytes, which inflected and compound forms share.
    """
    texts = pc.replace_substring_regex(texts, r"([^\pL\pN\s]+)", r" \1 ")
    for block in text_blocks(texts, lower=True):
        hashes = [block.hashes()]
        for size in PREFIX_BYTES:
            hashes.append(mix(hash_spans(block.data, block.begin, np.minimum(block.end, block.begin + size)) + np.uint64(size)))
        word = (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        pairs = np.unique((np.tile(block.row, len(hashes)) << FEATURE_BITS) | word)
        yield pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1), block.rows


@dataclass
class GradeModel:
    weights: np.ndarray  # one per hashed word
    thresholds: np.ndarray  # ascending, one less than grades

    def above(self, score: np.ndarray) -> np.ndarray:
        """For each score and threshold, the chance of a grade above the threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -500, 500)))


def fit_grades(row: np.ndarray, word: np.ndarray, grade: np.ndarray, *, least_rows: int = 5,
               penalty: float = 2e-3, steps: int = 160, rate: float = 0.1) -> GradeModel:
    """Maximum likelihood by Adam steps over all rows, on the words that a penalty leaves.

    A few words tell a bad document, among hundreds that say nothing. So the first half of the
    steps has a penalty on the size of each weight, and the second half moves only the words whose
    weight is not 0 by then, without it. ``row`` and ``word`` list the words of each row; those in fewer than ``least_rows``
    rows weigh 0 too.
    """
    rows, grades = len(grade), int(grade.max(initial=0)) + 1
    used, index, seen = np.unique(word, return_inverse=True, return_counts=True)
    often = seen[index] >= least_rows
    row, index = row[often], index[often]
    # thresholds are the first one and the logs of the steps between them
    values = np.concatenate([np.zeros(len(used)), [-1.0], np.zeros(max(grades - 2, 0))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    known = np.arange(rows)
    for step in range(1, steps + 1):
        gaps = np.exp(values[len(used) + 1:])
        thresholds = values[len(used)] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, values[index], rows)
        above = GradeModel(values, thresholds).above(score)
        above = np.hstack([np.ones((rows, 1)), above, np.zeros((rows, 1))])[:, :grades + 1]
        slope = above * (1 - above)
        chance = np.maximum(above[known, grade] - above[known, grade + 1], 1e-12)
        of_score = (slope[known, grade + 1] - slope[known, grade]) / chance / rows
        of_threshold = np.zeros(grades + 1)
        np.add.at(of_threshold, grade, slope[known, grade] / chance / rows)
        np.add.at(of_threshold, grade + 1, -slope[known, grade + 1] / chance / rows)
        of_threshold = of_threshold[1:grades]
        tail = np.cumsum(of_threshold[::-1])[::-1]
        change = np.concatenate([np.bincount(index, of_score[row], len(used)),
                                 tail[:1] if len(tail) else [0.0], tail[1:] * gaps])
        mean = 0.9 * mean + 0.1 * change
        square = 0.999 * square + 0.001 * change**2
        pace = rate * (1 - step / (steps + 1)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-4)
        values = values - pace * mean / (1 - 0.9**step)
        words = values[:len(used)]  # a view
        if step <= steps // 2:
            words[:] = np.sign(words) * np.maximum(np.abs(words) - pace[:len(used)] * penalty, 0)
            chosen = words != 0
        else:
            words[~chosen] = 0
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[used] = values[:len(used)]
    thresholds = values[len(used)] + np.concatenate([[0], np.cumsum(np.exp(values[len(used) + 1:]))])
    return GradeModel(weights, thresholds[:max(grades - 1, 1)])


def train_grades(rated: DataFrame, text: str = "text", grade: str = "grade", max_rows: int = 8_000,
                 id_column: str = "doc_id") -> GradeModel:
    """Fits on about ``max_rows`` rated rows, chosen by a hash of their text and id.

    Only their hashed words reach the driver. Rows without a text or grade are left out; without
    any row every document gets the same score.
    """
    rated = rated.where(F.col(text).isNotNull() & F.col(grade).isNotNull()).select(text, grade, id_column)
    share = max_rows / max(rated.count(), 1)
    if share < 1:
        rated = rated.where(F.pmod(F.xxhash64(text, id_column), F.lit(1_000_000)) < int(share * 1e6) + 1)

    @arrow_udf("binary")
    def words(texts: pa.Array) -> pa.Array:
        out: list[bytes] = []
        for row, word, rows in features(texts):
            cuts = np.searchsorted(row, np.arange(rows + 1))
            out += [word[a:b].astype("<i4").tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.array(out, pa.binary())

    rows = rated.select(words(text).alias("words"), F.col(grade).cast("int").alias("grade")).toPandas()
    lists = [np.frombuffer(x, "<i4") for x in rows["words"]]
    if not lists:
        return GradeModel(np.zeros(1 << FEATURE_BITS, np.float32), np.zeros(1))
    row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    return fit_grades(row, np.concatenate(lists).astype(np.int64), rows["grade"].to_numpy(np.int64))


def grade_text(text: str | Column, model: GradeModel) -> Column:
    """``expected_grade`` and ``tail_probability``, the chance of the best grade; null counts as empty."""

    @arrow_udf("struct<expected_grade: double, tail_probability: double>")
    def grades(texts: pa.Array) -> pa.Array:
        scores = [np.bincount(row, model.weights[word], rows) for row, word, rows in features(texts)]
        above = model.above(np.concatenate(scores) if scores else np.zeros(0))
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
                                          ["expected_grade", "tail_probability"])

    return grades(text)


def grade_documents(docs: DataFrame, model: GradeModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_grade``, ``tail_probability`` and ``kept``: whether the latter is ``least`` or more."""
    graded = docs.withColumn("graded", grade_text(text, model))
    return (graded.withColumns({name: F.col(f"graded.{name}") for name in ("expected_grade", "tail_probability")})
            .drop("graded").withColumn("kept", F.col("tail_probability") >= least))
