"""The corpus pipeline on small made-up documents."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, count=120):
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghijklmnop", k=r.randrange(3, 9))) for _ in range(count)]


def documents(spark, rows):
    return spark.createDataFrame([(i, " ".join(t), "en", "web", len(" ".join(t))) for i, t in rows], DOCS)


def test_repeated_rows_and_rows_without_an_id_keep_their_text(spark, scratch):
    texts = [prose(seed) for seed in range(5)]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[2]), (2, texts[3]), (None, texts[3]), (2, texts[4])]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    found = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert found == sorted((i, " ".join(texts[k])) for k, i in enumerate([1, 0, 0, 2, 2]))
    placed = corpus_pipeline.pack_sequences(spark, docs, scratch).collect()
    assert len({r.row_key for r in placed}) == 5


def test_copies_with_a_similarity_of_four_fifths_go(spark, scratch):
    text = prose(7)
    near, apart = list(text), list(text)
    near[30] = near[80] = "new"  # 106 of 126 five-word runs in common
    apart[20] = apart[50] = apart[80] = "other"  # 101 of 131
    docs = documents(spark, [(1, text), (2, near), (3, apart)])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()) == [1, 3]


def test_shared_passages_of_over_fifty_words_go(spark, scratch):
    shared = {size: prose(size, size) for size in (30, 55, 60, 90)}
    rows = [(10 * size + k, prose(1000 * size + k, 80) + passage + prose(5_000_000 + 1000 * size + k, 80)) for size, passage in shared.items() for k in range(3)]
    left = corpus_pipeline.drop_repeated_passages(spark, documents(spark, rows), scratch).collect()
    assert {size: sum(" ".join(p[1:-1]) in row.text for row in left) for size, p in shared.items()} == {30: 3, 55: 0, 60: 0, 90: 0}
