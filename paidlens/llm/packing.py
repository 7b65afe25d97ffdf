"""Packing of tokenized documents into sequences of a fixed length, with few tokens of padding.

Only lengths decide where a piece goes, so the plan is made from the number of pieces of each
length: at most as many numbers as a sequence has tokens, whatever the size of the corpus. Pieces
over a third of the capacity are matched first, two to a sequence at most, each with the longest
partner that fits; shorter ones then go, longest first, to the tightest gap. Spark numbers the
pieces of each length and looks up the place of each number in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from paidlens.llm.words import WordCodes, text_slices
from paidlens.session import checkpoint_root

PARTS_KEPT = 400_000
PUNCTUATION = ".,;:!?#$%&*|"
PIECES_TYPE = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"


@cache
def word_codes(path: str) -> WordCodes:
    """Token ids by a tokenizer that drops white space and case, and parts letters from punctuation.

    Blanks separate words. A word that is all letters, also as the tokenizer normalises it, is encoded
    apart from the punctuation behind it.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    tokenizer = Tokenizer.from_file(path)
    sample = [x.ids for x in tokenizer.encode_batch(["One two,\nthree!", "one", "two", ",", "three", "!"], add_special_tokens=False)]
    if sample[0] != sum(sample[1:], []):
        raise ValueError(f"{path} keeps case or white space, or joins letters and punctuation")
    known: dict[str, bytes] = {}

    def parts(word: str) -> tuple[str, str]:
        letters = word.rstrip(PUNCTUATION)
        if letters.isascii():
            return (letters.lower(), word[len(letters):]) if letters.isalpha() else (word, "")
        if len(letters) < len(word) and tokenizer.normalizer.normalize_str(letters).isalpha():
            return letters, word[len(letters):]
        return word, ""

    def code(words: list[str]) -> list[bytes]:
        if len(known) > PARTS_KEPT:
            known.clear()
        split = list(map(parts, words))
        new = list({part for pair in split for part in pair}.difference(known))
        for part, coded in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[part] = np.array(coded.ids, "<i4").tobytes()
        return [known[letters] + known[rest] for letters, rest in split]

    return WordCodes(code)


def token_pieces(text: str | Column, tokenizer_path: str, end_id: int, capacity: int) -> Column:
    """The pieces of each text: its ids and then ``end_id``, cut only where a piece is full."""
    end = end_id.to_bytes(4, "little")

    def cut(texts: pa.Array) -> Iterator[list[dict]]:
        for some in text_slices(texts):
            ids, starts = word_codes(tokenizer_path).of(pc.replace_substring(some, "\n", " "))
            for first, last in zip(starts.tolist(), starts[1:].tolist()):
                coded = ids[first:last].tobytes() + end
                yield [{"piece": k, "start": k * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                       for k, part in enumerate(coded[at:at + 4 * capacity] for at in range(0, len(coded), 4 * capacity))]

    @arrow_udf(PIECES_TYPE)
    def pieces(texts: pa.Array) -> pa.Array:
        return pa.array(cut(texts), pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()),
                                                        ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    return pieces(text)


class Plan:
    """Places for pieces: runs of pieces of one length in runs of sequences, at one offset."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int]] = []  # length, first number, first sequence, offset
        self.used: dict[int, int] = {}
        self.gaps: dict[int, list[tuple[int, int]]] = {}  # by tokens left: first sequence, how many

    def put(self, length: int, n: int, sequence: int, left: int) -> None:
        """``n`` pieces into as many sequences, each of which has ``left`` tokens left."""
        at = self.used.get(length, 0)
        self.runs.append((length, at, sequence, self.capacity - left))
        self.used[length] = at + n
        if left > length:
            self.gaps.setdefault(left - length, []).append((sequence, n))

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Where the pieces of each length go, given how many there are of each."""
    plan, left = Plan(capacity), dict(counts)
    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for length in large:
        partners = [x for x in large if x <= min(length, capacity - length)]
        for partner in partners:
            n = left[length] // 2 if partner == length else min(left[length], left[partner])
            if n:
                first = plan.open(n)
                plan.runs += [(length, plan.used.get(length, 0), first, 0)]
                plan.used[length] = plan.used.get(length, 0) + n
                plan.put(partner, n, first, capacity - length)
                left[length] -= n
                left[partner] -= n
            if not left[length]:
                break
        if left[length]:
            plan.put(length, left[length], plan.open(left[length]), capacity)
            left[length] = 0
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        n = left[length]
        while n:
            tightest = min((gap for gap in plan.gaps if gap >= length), default=None)
            if tightest is None:
                tightest, new = capacity, -(-n // (capacity // length))
                plan.gaps[capacity] = [(plan.open(new), new)]
            sequence, room = plan.gaps[tightest].pop()
            if not plan.gaps[tightest]:
                del plan.gaps[tightest]
            if room > n:
                plan.gaps.setdefault(tightest, []).append((sequence + n, room - n))
            plan.put(length, min(n, room), sequence, tightest)
            n -= min(n, room)
    return plan


def place(length: Column, number: Column, runs: Iterable[tuple[int, int, int, int]]) -> Column:
    """Sequence and offset of the ``number``-th piece of a length."""
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 44) + table[:, 1]

    @arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def places(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        n = numbers.to_numpy(zero_copy_only=False)
        run = table[np.searchsorted(keys, (lengths.to_numpy(zero_copy_only=False) << 44) + n, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 2] + n - run[:, 1]), pa.array(run[:, 3])],
                                          ["sequence_id", "offset"])

    return places(length, number)


def pack_documents(docs: DataFrame, tokenizer_path: str, *, id_column: str = "doc_id", text: str = "text",
                   end_id: int = 1, capacity: int = 4096, share_rows: int = 100_000) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A null or empty text is one piece that holds ``end_id`` only. Sequences are numbered from 0,
    and their pieces lie one after another from offset 0. Repeated rows are packed as often as
    they occur. No rows give no sequences.
    """
    checkpoint_root(docs.sparkSession)
    pieces = (docs.select(F.col(id_column), F.explode(token_pieces(text, tokenizer_path, end_id, capacity)).alias("p"))
              .select(id_column, "p.*").checkpoint())
    # the pieces of one length are numbered in shares: each share counts on from those before it
    shares = max(1, pieces.count() // share_rows)
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64(id_column, "piece", "ids_crc32"), F.lit(shares)))
    sizes = pieces.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = sizes.select("length", "share", F.expr(
        "sum(n) OVER (PARTITION BY length ORDER BY share) - n").alias("before"))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    numbered = pieces.withColumn("rank", F.expr(
        f"row_number() OVER (PARTITION BY length, share ORDER BY `{id_column}`, piece, ids_crc32) - 1"))
    number = (F.col("rank") + F.col("before")).cast("long")
    return (numbered.join(before, ["length", "share"])
            .withColumn("at", place(F.col("length"), number, plan.runs))
            .select(id_column, "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"))
