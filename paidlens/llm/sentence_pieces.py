"""SentencePiece models run by the ``tokenizers`` library.

The model file is read field by field and rebuilt: its normaliser, the mark for blanks, the
pieces with their scores (unigram, or merges in order of score) and byte fallback. Each word is
also encoded by ``sentencepiece`` itself when it is first seen. Where the two differ, as they may on
texts that spell out a control piece, its ids are kept and ``parity`` is false.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from paidlens.llm.words import WordCodes, text_slices

BLANK = "▁"
BYTE_PIECE = re.compile("<0x[0-9A-F]{2}>")
CODED = pa.struct([("ids", pa.list_(pa.int32())), ("parity", pa.bool_()), ("round_trip", pa.bool_())])
NORMAL, UNKNOWN, CONTROL, USER_DEFINED = 1, 2, 3, 4
UNIGRAM, BPE = 1, 2


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        size = {1: 8, 5: 4}.get(key & 7)
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = varint() if size is None else size
        yield key >> 3, data[at:at + size]
        at += size


@dataclass
class PieceModel:
    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, kind
    kind: int = UNIGRAM
    byte_fallback: bool = False
    unknown: int = 0
    character_map: bytes = b""
    leading_blank: bool = True
    merge_blanks: bool = True


def read_model(path: str) -> PieceModel:
    model = PieceModel()
    with open(path, "rb") as file:
        parts = list(message_fields(file.read()))
    for number, value in parts:
        if number == 1:
            piece = {1: b"", 2: struct.pack("<f", 0), 3: NORMAL} | dict(message_fields(value))
            model.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
        elif number == 2:
            trainer = dict(message_fields(value))
            model.kind = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
            model.unknown = trainer.get(40, 0)
        elif number == 3:
            normaliser = dict(message_fields(value))
            model.character_map = normaliser.get(2, b"")
            model.leading_blank = bool(normaliser.get(3, 1))
            model.merge_blanks = bool(normaliser.get(4, 1))
    if model.kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models can be rebuilt")
    return model


def build_tokenizer(model: PieceModel):
    """The same model as a ``tokenizers.Tokenizer``."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    ids = {piece: k for k, (piece, _, _) in enumerate(model.pieces)}
    if model.kind == UNIGRAM:
        tokenizer = Tokenizer(models.Unigram([(p, s) for p, s, _ in model.pieces], model.unknown, model.byte_fallback))
    else:
        words = {p: s for p, s, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
        merges = [(-score, ids[piece], piece[:k], piece[k:]) for piece, score in words.items()
                  for k in range(1, len(piece)) if piece[:k] in words and piece[k:] in words]
        tokenizer = Tokenizer(models.BPE(ids, [(a, b) for _, _, a, b in sorted(merges)], fuse_unk=True,
                                         unk_token=model.pieces[model.unknown][0], byte_fallback=model.byte_fallback))
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.merge_blanks:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(BLANK)] if model.leading_blank else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", BLANK)])
    if not any(BLANK in piece.lstrip(BLANK) for piece in ids):  # then no piece reaches over the start of a word
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{BLANK}+[^{BLANK}]*"), "isolated")
    tokenizer.decoder = decoders.Sequence([decoders.Replace(BLANK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *([decoders.Strip(" ", 1, 0)] if model.leading_blank else [])])
    return tokenizer


class PieceCodec:
    """Encodes texts word by word, remembering the words of this process, and decodes ids.

    Words can stand alone only if blanks are kept as they are. Texts that hold the mark for blanks, or blanks
    at an end or in a row, and all texts of models that rewrite blanks or characters or have pieces that
    reach over blanks, are encoded whole.
    """

    def __init__(self, path: str, threads: int):
        from sentencepiece import SentencePieceProcessor

        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
        model = read_model(path)
        self.tokenizer = build_tokenizer(model)
        over_blanks = any(BLANK in piece.lstrip(BLANK) for piece, _, _ in model.pieces)
        self.by_word = model.leading_blank and not (model.merge_blanks or model.character_map or over_blanks)
        self.own = SentencePieceProcessor(model_file=path)
        self.threads = threads
        self.words = WordCodes(self.code)
        self.differ: set[str] = set()
        said = [bytes([int(piece[3:5], 16)]) if model.byte_fallback and BYTE_PIECE.fullmatch(piece)
                else piece.replace(BLANK, " ").encode() for piece, _, _ in model.pieces]
        # the second half holds the pieces as they are at the start of a text
        self.said = pa.array(said + [x.removeprefix(b" ") if model.leading_blank else x for x in said], pa.large_binary())

    def code(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; texts on which the libraries differ are noted."""
        mine = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        theirs = self.own.encode(texts, num_threads=self.threads)
        self.differ.update(text for text, a, b in zip(texts, mine, theirs) if a.ids != b)
        return [np.array(ids, "<i4").tobytes() for ids in theirs]

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The list of ids of each text, and whether both libraries agree on them."""
        apart = pc.match_substring_regex(texts, f"^ | $|  |{BLANK}") if self.by_word else pa.repeat(True, len(texts))
        apart = np.flatnonzero(apart.to_numpy(zero_copy_only=False))
        whole = dict(zip(apart.tolist(), texts.take(pa.array(apart)).to_pylist()))
        parts, lengths, agree = [], np.zeros(len(texts) + 1, np.int64), np.ones(len(texts), bool)
        first = 0
        for at in [*whole, len(texts)]:
            if at > first:
                ids, starts = self.words.of(texts.slice(first, at - first))
                parts.append(ids)
                lengths[first + 1:at + 1] = np.diff(starts)
                if self.differ:
                    agree[first:at] = [self.differ.isdisjoint(x.split(" ")) for x in texts.slice(first, at - first).to_pylist()]
            if at in whole:
                parts.append(np.frombuffer(self.code([whole[at]])[0], "<i4"))
                lengths[at + 1] = len(parts[-1])
                agree[at] = whole[at] not in self.differ
                self.differ.discard(whole[at])
            first = at + 1
        ids = pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int32), pa.int32())
        return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), ids), pa.array(agree)

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids, none of which is null."""
        lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        ids[ends[:-1][lengths > 0]] += len(self.said) // 2
        said = self.said.take(pa.array(ids))
        _, where, data = said.buffers()
        where = np.frombuffer(where, np.int64)[ends] if len(said) else np.zeros(len(ends), np.int64)
        texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(where), data or pa.py_buffer(b"")])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:  # some ids are bytes that make no character
            return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.large_string())


@cache
def codec(path: str, threads: int) -> PieceCodec:
    return PieceCodec(path, threads)


def encode_pieces(text: str | Column, model_path: str, threads: int = 2) -> Column:
    """``ids`` of each text as sentencepiece gives them, ``parity``, whether the rebuilt model gives the same,
    and ``round_trip``, whether the ids give the text back; null counts as empty."""

    @arrow_udf("struct<ids: array<int>, parity: boolean, round_trip: boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        own, out = codec(model_path, threads), []
        for some in text_slices(texts):
            ids, parity = own.encode(some)
            out.append(pa.StructArray.from_arrays([ids, parity, pc.equal(own.decode(ids), some)], ["ids", "parity", "round_trip"]))
        return pa.concat_arrays(out) if out else pa.array([], CODED)

    return encode(text)


def decode_pieces(ids: str | Column, model_path: str, threads: int = 2) -> Column:
    """The text of each list of ids; null gives an empty text."""

    @arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return codec(model_path, threads).decode(pc.fill_null(lists, [])).cast(pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, ``n_tokens``, ``parity`` and ``round_trip``; columns of these names are replaced."""
    coded = encode_pieces(text, model_path)
    packed = docs.select(F.struct("*").alias("row"), coded.alias("coded"))
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name not in ("ids", "parity", "round_trip", "n_tokens")]
    return packed.select(*kept, "coded.*", F.size("coded.ids").alias("n_tokens"))
