"""Quality rules for documents: how much of a text repeats itself, and a few counts beside it.

Repeated passages come from a suffix array over the words of each text: neighbours in suffix
order share the longest common prefixes, and those prefixes are the maximal repeated passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from paidlens.llm.words import TextBlock, hash_spans, mix, text_blocks

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_covered_words", "longest_repeat")
COUNTS_TYPE = "struct<" + ", ".join(f"{name}: bigint" for name in COUNTS) + ">"


def longest_matches(words: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """For each position, the most words from there on that also occur elsewhere in its text.

    ``words`` holds equal numbers for equal words of one text, and no number in two texts;
    ``stop`` is the end of the text that a position belongs to. Suffixes are sorted by prefix
    doubling; only those that still tie with another are sorted again.
    """
    n = len(words)
    best = np.zeros(n, np.int64)
    if n < 2:
        return best
    rank = np.zeros(n, np.int64)
    active, key = np.arange(n), words
    levels: list[np.ndarray] = []
    while len(active):
        order = np.argsort(key, kind="stable")
        key, active = key[order], active[order]
        before = rank[active]
        at = np.arange(len(active))
        new = np.r_[True, key[1:] != key[:-1]]
        of_old = np.r_[True, before[1:] != before[:-1]]
        rank = rank.copy()
        rank[active] = (before + np.maximum.accumulate(np.where(new, at, 0))
                        - np.maximum.accumulate(np.where(of_old, at, 0)))
        levels.append(rank)
        active = active[~(new & np.r_[new[1:], True])]
        ahead = active + (1 << (len(levels) - 1))
        key = rank[active] * (n + 1) + np.where(
            ahead < stop[active], rank[np.minimum(ahead, n - 1)] + 1, 0)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    tied = levels[0][suffixes[:-1]] == levels[0][suffixes[1:]]
    left, right = suffixes[:-1][tied], suffixes[1:][tied]
    common = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        same = (a < stop[left]) & (b < stop[right])
        same &= levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)]
        common[same] += 1 << level
    best[left] = common
    best[right] = np.maximum(best[right], common)
    return best


def covered(match: np.ndarray, least: int, length: np.ndarray | int) -> np.ndarray:
    """Which words lie in a passage that starts at a match of ``least`` words or more."""
    at = np.flatnonzero(match >= least)
    size = length[at] if isinstance(length, np.ndarray) else length
    edges = np.bincount(at, minlength=len(match) + 1)
    edges -= np.bincount(at + size, minlength=len(match) + 1)
    return np.cumsum(edges[:-1]) > 0


def repeated_lines(block: TextBlock) -> np.ndarray:
    """Per row, the lines with a word that equal an earlier line of the row."""
    cuts = np.union1d(np.flatnonzero(block.data == 10) + 1, block.offsets)
    begin, end = cuts[:-1], cuts[1:] - (block.data[cuts[1:] - 1] == 10)
    filled = np.searchsorted(block.begin, end) > np.searchsorted(block.begin, begin)
    begin, end = begin[filled], end[filled]
    row = np.searchsorted(block.offsets, begin, "right") - 1
    keys = hash_spans(block.data, begin, end) ^ mix(row.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(row, minlength=block.rows) - np.bincount(row[first], minlength=block.rows)


def block_counts(block: TextBlock, min_repeat: int) -> np.ndarray:
    rows, words = block.rows, np.bincount(block.row, minlength=block.rows)
    stop = np.cumsum(words)[block.row] if len(block.row) else block.row
    keys = block.hashes() ^ mix(block.row.astype(np.uint64) + np.uint64(1))
    match = longest_matches(keys, stop)
    longest = np.zeros(rows, np.int64)
    np.maximum.at(longest, block.row, match)
    count = lambda flags: np.bincount(block.row[flags], minlength=rows)
    letters = (block.data & 0xC0) != 0x80
    blank = np.isin(block.data, [9, 10, 11, 12, 13, 32])
    return np.stack([words, block.per_row(letters & ~blank), block.per_row(SYMBOLS[block.data]),
                     repeated_lines(block), count(covered(match, 3, 3)),
                     count(covered(match, min_repeat, match)), longest])


def repetition_counts(text: str | Column, min_repeat: int = 10) -> Column:
    """A struct of counts for each text; a null text has no words and all counts are 0.

    ``n_repeat_words`` counts words in three-word windows that occur at least twice,
    ``n_covered_words`` words in repeated passages of ``min_repeat`` words or more, and
    ``longest_repeat`` the words of the longest repeated passage.
    """

    @arrow_udf(COUNTS_TYPE)
    def counts(texts: pa.Array) -> pa.Array:
        found = [block_counts(block, min_repeat) for block in text_blocks(texts)]
        table = np.concatenate(found, axis=1) if found else np.zeros((len(COUNTS), 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in table], list(COUNTS))

    return counts(text)


def failed_base(counts: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too few words, or too many of them in repeated three-word windows."""
    n = counts["n_words"]
    return (n < min_words) | (100 * counts["n_repeat_words"] > max_repeat_percent * n)


def acceptable(counts: Column, max_covered_percent: int = 30, max_repeat: int = 100) -> Column:
    """Whether a text passes both the base rules and the limits on repeated passages."""
    return (~failed_base(counts)
            & (100 * counts["n_covered_words"] <= max_covered_percent * counts["n_words"])
            & (counts["longest_repeat"] <= max_repeat))


def quality_report(docs: DataFrame, text: str = "text", min_repeat: int = 10) -> DataFrame:
    """The rows with a struct column ``repetition`` and verdicts ``base_failed`` and ``kept``."""
    counted = docs.withColumn("repetition", repetition_counts(text, min_repeat))
    return (counted.withColumn("base_failed", failed_base(F.col("repetition")))
            .withColumn("kept", acceptable(F.col("repetition"))))


def drop_repetitive(docs: DataFrame, text: str = "text", min_repeat: int = 10) -> DataFrame:
    """Only the rows whose text is acceptable, with their columns as they were."""
    return docs.where(acceptable(repetition_counts(text, min_repeat)))
