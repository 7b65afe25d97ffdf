"""Corpus operators on small rows made up here, odd ones included, against plain Python versions."""

from __future__ import annotations

import json
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paidlens.llm import near_duplicates
from paidlens.llm.chat import PART_TYPE, format_conversations, read_turns, text_part
from paidlens.llm.grading import grade_documents, train_grades
from paidlens.llm.language import identify_languages, train_profiles
from paidlens.llm.near_duplicates import near_duplicate_classes, samples
from paidlens.llm.packing import pack_documents, plan_sequences
from paidlens.llm.page_wrappers import extract_main_text, main_text, merge_wrappers, structure
from paidlens.llm.repetition import quality_report
from paidlens.llm.sentence_pieces import PieceCodec, encode_documents
from paidlens.llm.spot_signatures import likeness, spot_signatures
from paidlens.llm.url_rules import judge_urls
from paidlens.llm.words import text_blocks

ODD_TEXTS = [None, "", " ", "\n\n", "a", "é é é", "### !!!", "word " * 3000, "x" * 50_000]


def documents(spark, texts):
    rows = [(k, text, "en", "site", k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, node long")


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(words))


def longest_repeats(words):
    best = [0] * len(words)
    for i in range(len(words)):
        for j in range(i):
            n = 0
            while i + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            best[i], best[j] = max(best[i], n), max(best[j], n)
    return best


def test_repetition_equals_brute_force(spark):
    pick = random.Random(1)
    texts = ["".join(pick.choices(["a ", "b ", "c# ", "d\n", "é", "a b c d e ", "\t"], k=pick.randint(0, 60)))
             for _ in range(200)]
    for row in quality_report(documents(spark, texts), min_repeat=4).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"])
        best, counts = longest_repeats(words), row["repetition"]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert counts["n_words"] == len(words) and counts["word_chars"] == sum(map(len, words))
        assert counts["longest_repeat"] == max(best, default=0) and counts["n_repeat_words"] == len(again)
        assert counts["n_covered_words"] == len({k for i, n in enumerate(best) if n >= 4 for k in range(i, i + n)})


def test_repetition_of_odd_texts(spark):
    kept = {r["doc_id"]: r["kept"] for r in quality_report(documents(spark, [*ODD_TEXTS, prose(1, 200)])).collect()}
    assert [k for k, v in kept.items() if v] == [len(ODD_TEXTS)]


def test_near_duplicates_find_copies_and_edits(spark):
    base = [prose(k, 120) for k in range(12)]
    edited = [" ".join(w if k != 50 else "changed" for k, w in enumerate(t.split())) for t in base[:4]]
    texts = [*base, *edited, base[0], base[0], *ODD_TEXTS[:4], None]
    rows = {r["doc_id"]: r for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert [rows[k]["class_id"] for k in range(18)] == [*range(12), 0, 1, 2, 3, 0, 0]
    assert rows[0]["n_links"] == 1 and rows[11]["n_links"] == 0
    assert rows[18]["class_id"] == rows[22]["class_id"] and rows[18]["class_id"] != rows[19]["class_id"]
    assert near_duplicate_classes(documents(spark, texts).limit(0)).count() == 0


def test_near_duplicates_join_separate_edits_of_one_text(spark):
    texts = []
    for k in range(80):  # each is like the first text, but not like the others
        words = prose(1, 120).split()
        if k:
            words[5 + k % 50], words[65 + k * 7 % 50] = f"one{k}", f"other{k}"
        texts.append(" ".join(words))
    rows = near_duplicate_classes(documents(spark, texts)).collect()
    assert {r["class_id"] for r in rows} == {0}


@pytest.mark.parametrize("letters", [near_duplicates.CELL_LETTERS, 20_000])  # the second deals groups in shares
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, letters):
    monkeypatch.setattr(near_duplicates, "CELL_LETTERS", letters)
    pick, texts = random.Random(4), []
    for k in range(150):  # edits of three texts, from hardly any to too many
        words = prose(k % 3, 150).split()
        for _ in range(pick.randint(0, 8)):
            words[pick.randrange(150)] = f"edit{pick.randrange(10**6)}"
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    common = near_duplicates.common_words(docs)
    row, shingle, weight = near_duplicates.shingles(next(text_blocks(pa.array(texts), lower=True)), common)
    bags = [dict(zip(shingle[row == k].tolist(), weight[row == k].tolist())) for k in range(150)]
    classes = list(range(150))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            shared = sum(min(a[x], b[x]) for x in a.keys() & b.keys())
            if shared >= 0.8 * (sum(a.values()) + sum(b.values()) - shared):
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    assert 3 < len(set(classes)) < 140
    assert {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()} == dict(enumerate(classes))


def test_samples_tell_long_texts_apart():
    shingles = np.random.default_rng(1).integers(0, 1 << 64, 1_000_000, np.uint64)
    found = samples(np.repeat([0, 1], 500_000), shingles, np.full(len(shingles), 2, np.float32))
    assert (found[:, 0] == found[:, 1]).mean() < 0.1


def test_near_duplicates_compare_all_of_a_mixed_group(spark):
    shared = prose(1, 40)  # most texts have only this in common
    texts = [f"{shared} {prose(k, 120)}" for k in range(2, 42)]
    texts += [f"{text} end" for text in texts[20:]]
    rows = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert rows == {k: k if k < 40 else k - 20 for k in range(60)}


def test_languages_with_held_out_and_foreign_texts(spark):
    texts = [prose(k, 40, "abcdefg") for k in range(30)] + [prose(k, 40, "rstuvwxyz") for k in range(30)]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 30, "en").otherwise("de"))
    profiles = train_profiles(docs, "text", "lang", ["de", "en"])
    new = documents(spark, [prose(99, 30, "abcdefg"), prose(98, 30, "rstuvwxyz"), prose(97, 30, "жзийклмн"), None, "", "12 #"])
    for source in (None, F.col("source")):
        found = identify_languages(new, profiles, ["de", "en"], key=["doc_id"], declared="lang", host=source)
        found = {r["doc_id"]: (r["language"], r["kept"]) for r in found.collect()}
        assert found == {0: ("en", True), 1: ("de", True), **{k: ("und", False) for k in (2, 3, 4, 5)}}


def test_plan_fills_sequences_without_gaps():
    pick = random.Random(2)
    for _ in range(100):
        counts = {pick.randint(1, 60): pick.randint(1, 40) for _ in range(pick.randint(1, 30))}
        plan, filled = plan_sequences(counts, 60), {}
        runs = sorted(plan.runs)
        for run, after in zip(runs, [*runs[1:], (None, 0, 0, 0)]):
            stop = after[1] if after[0] == run[0] else counts[run[0]]
            for k in range(stop - run[1]):
                filled.setdefault(run[2] + k, []).append((run[3], run[0]))
        assert sum(map(len, filled.values())) == sum(counts.values()) and len(filled) == plan.sequences
        for pieces in filled.values():
            ends = np.cumsum([length for _, length in sorted(pieces)])
            assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 60


def test_packing_holds_every_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD_TEXTS, "Don't! A.B,c É,,, 12 <|endoftext|>", "ALİ. क्या, ड़! i̇.", *(prose(k, 300) for k in range(20))]
    rows = pack_documents(documents(spark, texts), path, capacity=512).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = rows[rows["doc_id"] == k].sort_values("piece")
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[a:a + 512].tobytes()) for a in range(0, len(ids), 512)]
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert (pieces["length"].cumsum() - pieces["length"] == pieces["offset"]).all() and pieces["length"].sum() <= 512


def test_pieces_agree_with_sentencepiece(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = encode_documents(documents(spark, [*ODD_TEXTS[:8], " a  b ", "日本 🎉 \t x", prose(3, 200)]), path).collect()
    assert all(r["parity"] and r["round_trip"] for r in rows)


def model_bytes(pieces, kind):
    """A small model file: 1 is unigram and 2 is BPE; blanks and characters are kept as they are."""
    def part(number, data):
        return bytes([number << 3 | 2, len(data)]) + data

    listed = [part(1, part(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([3 << 3, sort])) for text, score, sort in pieces]
    return b"".join(listed) + part(2, bytes([3 << 3, kind])) + part(3, part(1, b"identity") + bytes([3 << 3, 1, 4 << 3, 0]))


@pytest.mark.parametrize("extra", [[], [("<b>", 0.0, 4)], [("▁ab▁cd", -1.0, 1), ("ab▁cd", -2.0, 1)]])
@pytest.mark.parametrize("kind", [1, 2])
def test_pieces_of_random_texts_are_those_of_sentencepiece(tmp_path, kind, extra):
    from sentencepiece import SentencePieceProcessor

    letters = ["▁", *"abcd</s>unk"]
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *extra, ("ab", -3.0, 1), ("cd", -4.0, 1), ("▁ab", -5.0, 1),
              *((x, -9.0 - k, 1) for k, x in enumerate(dict.fromkeys(letters)))]
    path = tmp_path / "small.model"
    path.write_bytes(model_bytes(pieces, kind))
    pick = random.Random(5)
    texts = ["".join(pick.choices(["ab", "cd", " ", "▁", "</s>", "<unk>", "<b>", "İ", "a"], k=pick.randint(0, 9))) for _ in range(500)]
    ids, parity = PieceCodec(str(path), 1).encode(pa.array(texts, pa.large_string()))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert all(same for same, text in zip(parity.to_pylist(), texts) if "<" not in text)


def test_pieces_of_given_model_with_blank_marks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pick, codec = random.Random(6), PieceCodec(path, 1)
    texts = ["".join(pick.choices(["▁", " 1", " ", "the ", "İ.", "</s>", "<0x0A>", "\n", "🎉"], k=pick.randint(0, 9))) for _ in range(500)]
    ids, parity = codec.encode(pa.array(texts, pa.large_string()))
    assert ids.to_pylist() == codec.own.encode(texts) and all(parity.to_pylist())
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_page_text_leaves_furniture_out(spark):
    page = ("<html><head><title>t</title></head><body><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><div id=content><h2>Title {0}</h2><p>First &amp; long part {0} "
            "of a story  here<p>Second <i>pa</i>rt {0}<div class=advert>Buy</div></div><aside>Side {0}</aside>"
            "<section class=comments><p>Liked it {0}</p></section><footer>c</footer>")  # made up, with missing end tags
    rows = [(k, f"http://h{k % 2}.example/{k}", page.format(k)) for k in range(12)] + [(12, None, None), (13, "x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for limit in (1 << 20, 0):
        found = {r["page_id"]: r["text"] for r in extract_main_text(pages, broadcast_bytes=limit).collect()}
        assert found == {k: f"Title {k}\nFirst & long part {k} of a story here\nSecond part {k}" for k in range(12)} | {12: "", 13: ""}


def page_texts(spark, pages):
    rows = [(k, f"http://a.example/{k}", page) for k, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_page_text_of_a_host_with_several_layouts(spark):
    layouts = ["<article class='post news'><p>{}</p></article>", "<article class='post sport'><p>{}</p></article>",
               "<div id=content><p>{}</p></div>", "<div id=story><div><p>{}</p></div></div>"]
    texts = [f"Story {k} " + prose(k, 30) for k in range(24)]
    pages = [f"<html><body><nav>Home</nav>{layouts[k % 4].format(text)}<footer>c</footer></body></html>" for k, text in enumerate(texts)]
    assert page_texts(spark, pages) == texts


def test_page_text_keeps_what_articles_share(spark):
    pages = [f"<body><article><h1>Title {k}</h1><p>By the editors</p><p>Part {k}</p></article></body>" for k in range(8)]
    assert page_texts(spark, pages) == [f"Title {k}\nBy the editors\nPart {k}" for k in range(8)]


def test_page_text_keeps_paragraphs_after_a_shared_one():
    pages = [f"<body><div id=content><h2>Title {k}</h2><p>By the editors</p><p>Part {k}</p></div></body>" for k in range(8)]
    wrapper = merge_wrappers(json.dumps(structure(page).plain()) for page in pages)
    assert [main_text(page, wrapper) for page in pages] == [f"Title {k}\nBy the editors\nPart {k}" for k in range(8)]


@pytest.mark.parametrize("around", ["<body class='has-sidebar'>", "<body class=search>", "<div class='no-comments'>",
                                    "<div id='search-page'>", "<div class=search>"])
def test_page_text_inside_elements_named_like_furniture(around):
    page = f"{around}<article><p>A story of some length</p><div class='comment-list'>Liked it</div></article>"
    assert main_text(page, None) == "A story of some length"


@pytest.mark.parametrize("page, text", [
    ("<main><h1>Title</h1><p>Lead</p><article><p>A much longer story</p></article></main>", "Title\nLead\nA much longer story"),
    ("<article><p>Long first story</p></article><article><p>Second</p></article>", "Long first story\nSecond"),
    ("<article><p>Look at <img src=a.png> this cat</p></article>", "Look at this cat"),
    *((f"<article><p>Story</p><div class={name}><p>Liked it</p></div></article>", "Story")
      for name in ("user-comments", "post-comments", "reader-comments", "comments-list")),
    ("<article>" + "<div>" * 10_000 + "deep<nav><b>menu</b><div>more</div></nav>" + "</div>" * 10_000 + "<p>after</p></article>", "deep\nafter"),
    ("<div>" * 10_000 + "deep", "deep")])  # pages made up for the test
def test_page_text_of_single_pages(page, text):
    assert main_text(page, None) == text
    wrapper = merge_wrappers([json.dumps(structure(page).plain())] * 2)
    assert main_text(page, wrapper) == text


def test_page_text_keeps_other_columns(spark):
    pages = spark.createDataFrame([("http://a.example/", "<p>Some text</p>", "x", "y", "z")], "url string, html string, page_host string, host string, wrapper string")
    assert extract_main_text(pages).first().asDict() == {
        "url": "http://a.example/", "html": "<p>Some text</p>", "page_host": "x", "host": "y", "wrapper": "z", "text": "Some text"}


def test_url_rules_take_the_longest(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("", "/", "block")],
                                  "host string, path string, verdict string")
    urls = {"http://A.NET/en/x?q": ("a.net/en/", "allow"), "http://b.a.net/e": ("net/", "block"), "http://net": (None, "allow"),
            "http://xa.net/en/": ("net/", "block"), None: (None, "allow"), "a.net/en/": (None, "allow"), "x://net/#a": ("net/", "block")}
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, rule string")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(urls) and all(urls[r["url"]] == (r["rule"], r["verdict"]) for r in rows)
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 2 * len(urls)


def test_spot_signatures_tell_edits_from_other_texts(spark):
    text = " the ".join(prose(4, 200).split(" "))
    pairs = [(text, text), (text, text[:len(text) * 3 // 4]), (text, " the ".join(prose(5, 200).split(" "))), (None, ""), ("###", "%%%")]
    found = (spark.createDataFrame(pairs, "a string, b string")
             .select(spot_signatures("a").alias("x"), spot_signatures("b").alias("y")).select(likeness("x", "y")).collect())
    same, part, other, empty, signs = (r[0] for r in found)
    assert same == 1 and 0.6 < part < 0.9 and other < 0.05 and empty == 1 and signs == 0


def test_chat_reads_back_with_attachments(spark):
    tricky = "\\l </turn>\n<turn user> <image 0> \\"  # made up to look like the template's own marks
    turns = spark.createDataFrame([(1, 1, "assistant", tricky), (1, 0, "user", tricky), (1, 2, None, None)],
                                  "conv_id long, turn int, role string, text string")
    row = format_conversations(turns.withColumn("content", text_part("text"))).first()
    assert read_turns(row["formatted"]) == [("user", tricky), ("assistant", tricky), ("", "")]
    assert len(row["loss_spans"]) == 1
    mixed = turns.limit(1).withColumn("content", F.expr(
        "array(named_struct('kind', 'text', 'text', 'see', 'ref', null, 'width', null, 'height', null, 'seconds', null, 'pages', null),"
        "named_struct('kind', 'image', 'text', null, 'ref', 'cat.png', 'width', 57, 'height', 28, 'seconds', null, 'pages', null))")
        .cast(f"array<{PART_TYPE}>"))
    row = format_conversations(mixed).first()
    assert row["formatted"] == "<turn assistant>see<image 0></turn>\n"
    assert row["attachments"][0].asDict() == {"place": 0, "turn": 0, "kind": "image", "ref": "cat.png", "tokens": 3}


def test_grades_on_held_out_texts(spark):
    texts = [prose(k, 60) + {0: " ### |||", 1: " zonkish", 2: ""}[k % 3] for k in range(1500)]
    docs = documents(spark, texts).withColumn("grade", (F.col("doc_id") % 3).cast("int"))
    model = train_grades(docs.where("doc_id < 1200"))
    held = grade_documents(docs.where("doc_id >= 1200"), model).toPandas()
    assert (held["kept"] == (held["grade"] == 2)).mean() > 0.9
    assert held.groupby("grade")["expected_grade"].mean().is_monotonic_increasing
    assert grade_documents(documents(spark, ODD_TEXTS), model).count() == len(ODD_TEXTS)


def test_grades_sample_copies_like_other_rows(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr("paidlens.llm.grading.fit_grades", lambda row, word, grade: sizes.append(len(grade)))
    train_grades(documents(spark, ["one text"] * 1000).withColumn("grade", F.lit(1)), max_rows=200)
    assert 100 < sizes[0] < 300


@pytest.mark.parametrize("tables", ["odd"])
def test_pipeline_keeps_one_of_each(spark, tables):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() <= spark.read.parquet(f"{folder}/documents.parquet").count()


def test_long_texts_reach_python_in_small_batches(spark):
    import corpus_pipeline

    @F.arrow_udf("long")
    def batch_rows(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts), pa.int64())

    docs = spark.range(0, 4000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"))
    corpus_pipeline.keep_acceptable(spark, docs, "")
    assert docs.select(batch_rows("text").alias("n")).agg(F.max("n")).first()[0] < 1000
