"""Corpus operators on small made-up rows, against brute force and exact round trips.

The credentials in these texts are made up for the tests.
"""

import os
import random
import time

import numpy as np
import pytest

from orderflow.llm import batches, bpe, graph, language, near_duplicates, packing, quality, quotations, repeats, secrets, top_k, url_rules
from orderflow.llm.queries import tokenizer_definition
from orderflow.llm.suffixes import suffix_array
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, spans string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, None, "old") for i, t in enumerate(texts)], DOCS)


def test_suffixes_are_sorted():
    r = random.Random(1)
    for _ in range(2000):
        text = [r.randrange(3) for _ in range(r.randrange(1, 30))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_secrets(spark):
    found = secrets.find_secrets(docs(spark, [None, "", "é token = 'abcdef1' x", "password:token:abcdefg"])).orderBy("doc_id")
    rows = [[tuple(s) for s in r.spans] for r in found.collect()]
    assert rows == [[], [], [("assign", 2, 18)], []]
    clean = secrets.redact_secrets(docs(spark, ["a secret=abcdefgh b", None])).orderBy("doc_id").collect()
    assert [r.text for r in clean] == ["a [SECRET] b", None]


def test_private_keys_go_with_their_body(spark):
    # Made-up key material for the test.
    lines = ["MIIEpAIBAAKCAQEA" + c * 48 for c in "aB7+"] + ["q83vEjRWeJA="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    body = "\n".join(lines)
    cases = {
        f"a\n{begin}\n{body}\n{end}\nb": "a\n[SECRET]\nb",
        f"a {begin}\r\n{fields}{body}\n{end} b {begin}\n{body}\n{end}": "a [SECRET] b [SECRET]",
        f'{{"key": "{begin}\\n{"\\n".join(lines)}\\n{end}\\n"}}': '{"key": "[SECRET]\\n"}',
        f"a\n{begin}\n{body}\n\nThe text goes on.": "a\n[SECRET]\n\nThe text goes on.",
        f"a\n{begin}\n{fields}{body}": "a\n[SECRET]",
        f"{begin} {' '.join(lines[:4])} and more": "[SECRET] and more",
        f"Keys begin with {begin} and go on.": "Keys begin with [SECRET] and go on.",
        f"{begin}\n{body}\n{begin}\n{body}\n{end}\nb": "[SECRET]\n[SECRET]\nb",
    }
    clean = secrets.redact_secrets(docs(spark, list(cases))).orderBy("doc_id").collect()
    assert [r.text for r in clean] == list(cases.values())
    spans = secrets.find_secrets(docs(spark, [f"a {begin}\n{body}\n{end} b"])).first().spans
    assert ("private_key", 2, len(f"a {begin}\n{body}\n{end}")) in [tuple(s) for s in spans]


def test_encoding_round_trip():
    encoder = bpe.BytePairEncoder(tokenizer_definition())
    texts = ["", "  a  b \n", "naïve 日本<|endoftext|>x", "a" * 500, "we'll\t\tsee 42!"]
    assert [encoder.decode(ids) for ids in encoder.encode(texts)] == texts
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids == b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids)


def test_packing_is_gapless():
    r = random.Random(2)
    counts = {n: r.randrange(1, 40) for n in range(1, 65)}
    used = {}
    for length, first, end, sequence, offset in packing.plan_slots(counts, 64):
        for k in range(end - first):
            used.setdefault(sequence + k, []).append((offset, length))
    assert sum(len(v) for v in used.values()) == sum(counts.values())
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_near_duplicates_and_repeats(spark):
    words = [f"w{i}" for i in range(200)]
    other = words[:100] + ["new"] + words[101:]
    texts = [" ".join(words), " ".join(other), " ".join(words).upper(), "one two", None, "", " ".join(reversed(words))]
    rows = near_duplicates.near_duplicates(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [0, 0, 0, 3, 4, 5, 6]
    left = repeats.remove_repeats(docs(spark, texts), width=400).orderBy("doc_id").collect()
    cut = " ".join(words[:100]) + " "
    assert len(cut) < 400  # only the common ending is long enough
    assert bytes(left[0].rest).decode() == cut + "w100" and bytes(left[1].rest).decode() == cut + "new"
    assert left[4].n_bytes == 0 and left[3].removed == []


def test_quality_statistics(spark):
    row = quality.with_statistics(docs(spark, ["a b c d e\na b c d e\n#é"])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (11, 12, 1, 1, 10)


def test_small_groups_are_judged_by_wider_ones(spark):
    # Made-up junk, each with a source of its own or few others, among made-up words.
    r = random.Random(3)
    words = [["".join(r.choices("abcdefgh", k=r.randrange(3, 9))) for _ in range(r.randrange(40, 200))] for _ in range(90)]
    rows = [(i, " ".join(w), "en" if i % 3 else None, f"site{i // 2}") for i, w in enumerate(words)]
    junk = " ".join(f"{'#$%&|<>*' * 3}{i}" for i in range(50))
    rows += [(100, junk, "en", "alone"), (101, junk, None, None), (102, junk, "en", "site1"), (103, junk, "xx", "other")]
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert not found.filter("base_failed").count()
    assert {r.doc_id for r in found.filter("not kept").collect()} == {100, 101, 102, 103}


def test_top_k_keeps_ties_by_id(spark):
    rows = spark.createDataFrame([(i, [i % 3, -1, 2, 0]) for i in range(12)], "id long, values array<long>")
    found = top_k.top_k(rows, F.col("id") == 0, k=5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, 5) for i in (1, 2, 3, 4, 5)]


def test_url_rules(spark):
    pages = spark.createDataFrame([(1, "https://A.b.net/en/x?y"), (2, None), (3, "http://xnet/"), (4, "u://b.net/q")], "i int, url string")
    rules = [url_rules.UrlRule("net", "/", "block"), url_rules.UrlRule("b.net", "/en/", "allow")]
    found = url_rules.judge_urls(pages, rules).orderBy("i").collect()
    assert [(r.rule, r.verdict) for r in found] == [("b.net/en/", "allow"), (None, "allow"), (None, "allow"), ("net/", "block")]


def test_quotations_link_to_their_origin(spark):
    turns = [(1, 0, "u", "Hi  there"), (1, 1, "a", "> hi there\nHello"), (1, 2, "u", ">> Hi there\n> hello\nBye"), (1, 3, "a", None)]
    rows = quotations.link_quotations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert [(r.reply_to, r.thread, r.text) for r in rows.orderBy("turn").collect()] == [
        (None, 0, "Hi  there"), (0, 0, "Hello"), (1, 0, "Bye"), (None, 3, None),
    ]


def linked(spark, texts):
    """Turn, thread and reply_to of made-up messages of one conversation."""
    turns = [(1, k, "u", text) for k, text in enumerate(texts)]
    rows = quotations.link_quotations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    return [(r.thread, r.reply_to) for r in rows.orderBy("turn").collect()]


def test_threads_go_back_to_the_first_message(spark):
    chain = ["one", "> one\ntwo", "> two\nthree", "> three\nfour", "> four\nfive", "other", "> other\nsix"]
    assert linked(spark, chain) == [(0, None), (0, 0), (0, 1), (0, 2), (0, 3), (5, None), (5, 5)]


def test_parts_and_interleaved_quotations_are_found(spark):
    long = "First point,\nwith a second line.\n\nAnother point.\n\nThe end of it."
    texts = [
        long,
        "Something else.",
        "> Another point.\nYes.",
        "> First point,\n> with a second line.\nNo.\n> Something else.\nMaybe.",
        "> with a second line.\nWhy?",
        "> No.\n> Maybe.\nSure?",
        "> Never said by anyone in this place.\n> Yes.\nWell.",
    ]
    assert linked(spark, texts) == [(0, None), (1, None), (0, 0), (1, 1), (0, 0), (1, 3), (6, None)]


def test_rare_languages_are_learned(spark):
    r = random.Random(4)

    def text(letters):
        return " ".join("".join(r.choices(letters, k=r.randrange(2, 8))) for _ in range(30))

    common = [(text("abcdefgh"), "aa") for _ in range(1500)]
    rare = [(text("qrstuvwxyz"[k : k + 4]), f"r{k}") for k in range(6)]
    model = language.fit_languages(spark.createDataFrame(common + rare + rare, "text string, lang string"), most=100)
    assert model.labels == ["aa", *(f"r{k}" for k in range(6))]
    found = language.identify_languages(docs(spark, [text("qrst"), text("vwxy"), text("abcdefgh")]), model)
    assert [row.lang_pred for row in found.orderBy("doc_id").collect()] == ["r0", "r5", "aa"]


def test_texts_without_spaces_are_read_whole(spark):
    # Made-up texts that begin and end alike and differ between.
    r = random.Random(6)
    letters = {"ja": "あいうえおかきくけこ", "zh": "的一是不了人我在有他"}
    texts = [("日本語" + "".join(r.choices(letters[k], k=r.randrange(20, 3000))) + "文字", k) for k in letters for _ in range(60)]
    model = language.fit_languages(spark.createDataFrame(texts[:50] + texts[60:110], "text string, lang string"))
    rest = texts[50:60] + texts[110:]
    found = language.identify_languages(docs(spark, [text for text, _ in rest]), model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in found] == [k for _, k in rest]
    data = "ab 日本語のとても長い文です internationalization".encode()
    starts, ends, bounds = language.units(language.np.frombuffer(data, "uint8"), language.np.array([0, len(data)]))
    parts = [data[a:b].decode() for a, b in zip(starts, ends, strict=True)]
    assert parts[0] == "ab" and parts[-1] == "internationalization" and "".join(parts[1:-1]) == "日本語のとても長い文です"
    assert max(len(part.encode()) for part in parts[1:-1]) <= 12 and bounds.tolist() == [0, len(parts)]


def test_top_k_is_exact_for_large_numbers_and_uneven_vectors(spark):
    r = random.Random(8)
    vectors = {i: [r.randrange(-(2**30), 2**30) for _ in range(r.choice([0, 3, 7, 7, 7]))] for i in range(60)}
    rows = spark.createDataFrame(list(vectors.items()), "id long, values array<long>")
    found = top_k.top_k(rows, F.col("id") % 9 == 0, k=4).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 60, 9):
        scores = {i: sum(a * b for a, b in zip(vectors[q], vectors[i])) for i in vectors if i != q}
        expected += [(q, i, scores[i]) for i in sorted(scores, key=lambda i: (-scores[i], i))[:4]]
    assert [(x.query_id, x.vec_id, x.score) for x in found] == expected


def test_white_space_passages_and_long_words(spark):
    r = random.Random(9)
    blank = "".join(r.choices(" \t", k=500))
    rows = repeats.remove_repeats(docs(spark, ["a" + blank + "b", "c" + blank + "d", " " * 900])).orderBy("doc_id").collect()
    assert [bytes(row.rest) for row in rows] == [b"ab", b"cd", b""]
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["".join(r.choices(letters, k=3000)) for letters in ("a", "ab", "abcdefghijklmnopqrstuvwxyz", "theinrstaoé")]
    encoder = bpe.BytePairEncoder(tokenizer_definition())
    assert encoder.rising
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids == b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids)


def test_top_k_equals_brute_force_in_every_group_and_round(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SENT_NUMBERS", 200)
    monkeypatch.setattr(top_k, "BLOCK", 16)
    r = random.Random(3)
    centres = [[r.randrange(-900, 900) for _ in range(8)] for _ in range(6)]
    vectors = {i: [c + r.randrange(-60, 60) for c in centres[r.randrange(6) if i % 3 else 0]] for i in range(400)}
    rows = spark.createDataFrame([*vectors.items(), (1000, None)], "id long, values array<long>")
    found = top_k.top_k(rows, F.col("id") % 7 == 0, k=5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 400, 7):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert [tuple(row) for row in found] == expected
    assert top_k.top_k(rows.limit(0), F.lit(True)).count() == 0


def test_distant_blocks_are_not_multiplied(monkeypatch):
    def refuse(*_):
        raise AssertionError("multiplied")

    monkeypatch.setattr(top_k, "_products", refuse)
    near, far = np.array([[100, 0, 0, 0]]), np.array([[-90, 5, 0, 0], [-80, 0, 5, 0]])
    assert list(top_k.likely_entries(near, far, np.array([5000.0]))) == []


def alike(spark, size):
    """Made-up texts from one template, each with changes of its own; every 50th is a near copy of the one before."""
    r = random.Random(size)
    template, texts = [f"w{k}" for k in range(300)], []
    for k in range(size):
        words = list(texts[-1] if k % 50 == 49 else template)
        for at in r.sample(range(300), 1 if k % 50 == 49 else 14):
            words[at] = f"x{r.randrange(10**9)}"
        texts.append(words)
    return docs(spark, [" ".join(words) for words in texts])


def test_alike_but_unlinked_texts_are_not_paired(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE", 16)
    written, real = [], near_duplicates._tiles

    def counted(*args):
        found = real(*args)
        written.append(found.count())
        return found

    monkeypatch.setattr(near_duplicates, "_tiles", counted)
    for size in (1000, 4000):
        found = near_duplicates.near_duplicates(alike(spark, size).select("doc_id", "text"))
        groups = {r.doc_id: r.component_id for r in found.collect()}
        assert groups == {k: k - 1 if k % 50 == 49 else k for k in range(size)}
    # Four times the texts would take sixteen times the rows if all were paired.
    assert written[1] < 10 * written[0], written


def test_repeated_passages_hash_every_text_once(spark, monkeypatch):
    plans = []

    def stored(frame, store=repeats.stored):
        plans.append(frame._jdf.queryExecution().optimizedPlan().toString())
        return store(frame)

    monkeypatch.setattr(repeats, "stored", stored)
    shared = " ".join(f"word{i}" for i in range(60))
    left = repeats.remove_repeats(docs(spark, [f"one {shared}", f"two {shared}", "three"])).orderBy("doc_id").collect()
    assert [bytes(row.rest) for row in left] == [b"one", b"two", b"three"]
    assert plans[0].count("MapInArrow") == 1


def test_storing_rows_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = disk.getAllFiles()
        return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}

    before = shuffle_files()
    counts = batches.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    end = time.time() + 10
    while (left := shuffle_files() - before) and time.time() < end:
        time.sleep(0.1)
    assert not left
    assert sum(row["count"] for row in counts.collect()) == 1000


def test_components_of_a_long_path_and_of_no_links(spark):
    path = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(row) for row in graph.components(path).collect()} == {(k, 1) for k in range(1, 61)}
    assert graph.components(path.filter("a < 0")).collect() == []
