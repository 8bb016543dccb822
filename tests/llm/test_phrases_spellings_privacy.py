"""Phrases, spellings and personal data on small made-up rows, against plain Python."""

import random
import re
from collections import Counter

from orderflow.llm import phrases, privacy, spellings
from pyspark.sql import functions as F


def test_tries_find_every_phrase():
    r = random.Random(1)
    words = phrases.np.arange(1, 40, dtype=phrases.np.uint64) * phrases.np.uint64(7919)
    known = {tuple(r.choices(range(39), k=r.randrange(1, 5))) for _ in range(900)}
    table = phrases.np.zeros((len(known), 4), phrases.np.uint64)
    for row, phrase in enumerate(sorted(known)):
        table[row, : len(phrase)] = words[list(phrase)]
    text = r.choices(range(39), k=3000)
    joined = phrases.np.array([r.random() < 0.9 for _ in text[1:]] + [False])
    found = set()
    for length, at, items in phrases.PhraseTrie(table).matches(words[text], joined):
        found |= {(length, place, item) for place, item in zip(at.tolist(), items.tolist(), strict=True)}
    expected = set()
    for row, phrase in enumerate(sorted(known)):
        for place in range(len(text) - len(phrase) + 1):
            if tuple(text[place : place + len(phrase)]) == phrase and joined[place : place + len(phrase) - 1].all():
                expected.add((len(phrase), place, row))
    assert found == expected


def expected_phrases(rows, least):
    counts = {}
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").lower()):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 5):
                for k in range(len(words) - size + 1):
                    counts.setdefault(lang or "und", Counter())[tuple(words[k : k + size])] += 1
    out = {}
    for lang, own in counts.items():
        frequent = {p: n for p, n in own.items() if len(p) > 1 and n >= least}
        for p, a in frequent.items():
            inside = [n for q, n in frequent.items() if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} "]
            if not any(100 * n >= 80 * a for n in inside):
                cuts = [(2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                out[lang, " ".join(p)] = (a, left, right, score)
    return out


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    r = random.Random(2)
    rows = [(r.choice(["en", "de", None]), "".join(r.choice("aAbcd") + r.choice(["  ", " ", "\t", ". ", "\n"]) for _ in range(60))) for _ in range(40)]
    rows += [("en", None), ("en", ""), ("xx", " .\n"), rows[0], rows[0]]
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 40)  # several tries
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = phrases.collocations(docs, least=4).collect()
    assert {(x.lang, x.phrase): (x.a, x.l, x.r, x.score) for x in found} == expected_phrases(rows, 4)
    order = [(x.lang, -x.score, -x.a, x.phrase) for x in sorted(found, key=lambda x: (x.lang, x.rank))]
    assert order == sorted(order)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_near_words_equal_brute_force(spark):
    r = random.Random(3)
    words = {"".join(r.choices("abé", k=r.randrange(2, 9))) for _ in range(500)} | {"abcabc" * 40, "abcabc" * 40 + "a"}
    counts = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    found = [(x.word, x.near) for x in spellings.near_pairs(counts).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if near(a, b)}


def test_spellings_follow_chains_to_the_root(spark):
    counts = [("colour", 500), ("color", 90), ("colr", 10), ("colt", 10), ("other", 3), ("clour", 99)]
    rows = spellings.spelling_variants(spark.createDataFrame(counts, "word string, n long")).collect()
    assert {x.word: tuple(x)[1:] for x in rows} == {
        "colour": (None, "colour", 500, 2, None),
        "color": ("colour", "colour", 90, 2, 500),
        "colr": ("color", "colour", 10, 2, 90),
        "colt": (None, "colt", 10, 1, None),
        "other": (None, "other", 3, 0, None),
        "clour": ("colour", "colour", 99, 1, 500),
    }
    words = spark.createDataFrame([("abcdef",)] * 5 + [("abcdeg",)] * 4 + [("abc",)] * 9 + [(None,)] * 9, "word string")
    assert [tuple(x) for x in spellings.spelling_groups(words).collect()] == [("abcdef", None, "abcdef", 5, 0, None)]


def test_personal_data_is_found_in_place(spark):
    # Made-up contact data for the test.
    text = "é mail a.b@c.de_x@y.org, 10.0.0.255.1.2.3.4 or 300.1.1.1; 4111 1111-1111 1111, 4111 1111 1111 1112. +49 (30) 123456-7) +1"
    rows = [(1, text, "kept"), (2, None, "kept"), (3, "", None), (4, "x" * 100_000 + "@" + "1 " * 30_000, None), (1, text, "kept")]
    docs = spark.createDataFrame(rows, "id int, text string, email string")
    found = privacy.find_personal_data(docs).withColumn("spans", privacy.listed_spans(privacy.KINDS)).orderBy("id").collect()
    expected = []
    for kind, pattern in {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"10\.0\.0\.255|1\.2\.3\.4",
        "card": "4111 1111-1111 1111", "phone": r"\+49 \(30\) 123456-7",
    }.items():
        expected += [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text)]
    assert [x.spans for x in found] == [",".join(expected), ",".join(expected), "", "", ""]
    clean = privacy.sanitize(docs).orderBy("id").collect()
    assert clean[0].text == "é mail [EMAIL][EMAIL], [IP].[IP] or 300.1.1.1; [CARD], 4111 1111 1111 1112. [PHONE]) +1"
    assert [tuple(x) for x in clean[2:4]] == [rows[1], rows[2]] and clean[4].text == rows[3][1] and clean[0].email == "kept"


def test_terms_that_give_an_owner_away_are_generalised(spark):
    # Made-up names and addresses for the test.
    r = random.Random(5)
    common = ["write", "to", "the", "office", "or", "call", "them", "soon", "please", "again"]
    texts = [" ".join(r.choices(common, k=30)) for _ in range(200)]
    texts += [f"{' '.join(r.choices(common, k=6))} Zoltana zq77 9184 zt@home.example {' '.join(r.choices(common, k=6))}" for _ in range(5)]
    texts += ["We met Zoltana again", "write to info@home.example"] + ["copy Unico uni@home.example"] * 9
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, text string")
    terms = {x.term for x in privacy.disclosing_terms(privacy.find_entities(docs)).collect()}
    assert terms == {"zoltana", "zq77", "9184"}
    clean = {x.id: x.text for x in privacy.sanitize(docs).collect()}
    assert clean[205] == "We met [NAME] again" and clean[206] == "write to [EMAIL]" and clean[207] == "copy Unico [EMAIL]"
    assert "[NAME]  [NUMBER] [EMAIL]" in clean[200] and clean[0] == texts[0]


def test_running_sums_span_blocks(spark):
    row = spark.range(1).select(F.sequence(F.lit(1), F.lit(300)).cast("array<long>").alias("x")).select(privacy.running_sums(F.col("x")).alias("s"))
    assert row.first().s == [k * (k + 1) // 2 for k in range(300)]
