import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossrun.llm import class_model


def test_base_scores_match_brute_force(spark, corpus):
    corpus = corpus + [(1000 + i, t.title() if i % 2 else t.upper()) for i, t in corpus[::3] if t]
    documents = spark.createDataFrame(corpus, "doc_id long, text string").repartition(5)
    held = {i: crc32(str(i).encode()) % 7 == 2 for i, _ in corpus}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in corpus}
    counts = Counter(w for i in tokens if not held[i] for w in tokens[i])
    total, kinds = sum(counts.values()), len(counts)
    rows = class_model.score_texts(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, 40, 20, 5).collect()
    assert len(rows) == len(corpus)
    for r in rows:
        words = tokens[r.doc_id]
        assert r[1:5] == (held[r.doc_id], len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))
        assert r.score < 0


def test_classes_help_on_unseen_text(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = class_model.score_texts(documents, F.col("doc_id") % 5 == 0).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_exchange_finds_classes():
    # made-up bigrams: even words are always followed by odd ones
    n = np.fromfunction(lambda i, j: 20.0 * ((i + j) % 2), (12, 12))
    group = class_model.exchange(np.pad(n, (0, 1)), 12, 2)
    assert len(set(group[:12:2])) == 1 and len(set(group[1:12:2])) == 1 and group[0] != group[1]


def test_rare_words_join_the_class_of_their_neighbours(spark):
    # made-up language: a word for a thing and one for a deed take turns; six of each are frequent, all are equally long
    rng = random.Random(3)
    things, deeds = ([f"{kind}{i:02}" for i in range(36)] for kind in "td")
    turns = lambda a, b: " ".join(w for pair in zip(a, b) for w in pair)
    texts = [turns(rng.choices(things[:6], k=6), rng.choices(deeds[:6], k=6)) for _ in range(200)]
    for i in range(6, 36):
        texts += [turns([things[i], rng.choice(things[:6])], [rng.choice(deeds[:6]), deeds[i]])] * 2
    texts += [turns(things[6:], deeds[6:]), " ".join(things[6:] + deeds[6:])]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for head in (12, 1000):
        rows = class_model.score_texts(documents, F.col("doc_id") >= len(texts) - 2, head, 12, 2).where("held_out").orderBy("doc_id").collect()
        assert rows[0].base_score == pytest.approx(rows[1].base_score)
        assert rows[0].score > rows[1].score + 10


def test_no_training_text(spark):
    documents = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    rows = class_model.score_texts(documents, F.lit(True)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows] == [(1, 0, 0, 0), (3, 0, 0, 0)]


def test_rows_of_one_document_are_summed(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "c"), (2, "a")], "doc_id long, text string")
    rows = class_model.score_texts(documents, F.lit(False), 2, 2, 2).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(1, 5, 5, 7), (1, 5, 5, 7), (2, 2, 2, 7)]
