import re
from collections import Counter, defaultdict

import pytest

from corpus_pipeline import apply_quality_rules
from lossrun.llm.line_frequency import line_quality
from lossrun.llm.phrase_index import contamination


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_matches_brute_force(spark, corpus):
    corpus = [*corpus, *((1000 + i, "Menu | Home\n" + " ".join(f"w{i}x{k}" for k in range(3 if i % 2 else 60))) for i in range(12)), (2000, "a b c " * 30), (2001, "#$ x\n#$ x\n\n \n#$ x ")]
    documents = spark.createDataFrame([(i, t, None if i % 3 else "h", "x") for i, t in corpus], "doc_id long, text string, source string, lines string")
    hosts = defaultdict(set)
    for i, text in corpus:
        for line in (text or "").split("\n"):
            if words_of(line):
                hosts[bool(i % 3), " ".join(words_of(line)).lower()].add(i)
    for r in line_quality(documents, limit=3).collect():
        text = dict(corpus)[r.doc_id] or ""
        words, lines = words_of(text), [line for line in text.split("\n") if words_of(line)]
        grams = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for j in range(i, i + 3)}
        common = lambda line: len(s := hosts[bool(r.doc_id % 3), " ".join(words_of(line)).lower()]) > 3 and r.doc_id > min(s)
        lost = sum(len(words_of(line)) for line in lines if common(line))
        left = "\n".join(line for line in text.split("\n") if not words_of(line) or not common(line))
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert r[1:] == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
            failed, not failed and lost <= 0.8 * len(words), lost,
            left if lost else dict(corpus)[r.doc_id],
        ), r.doc_id


def test_shared_lines_leave_the_corpus(spark, tmp_path):
    # made-up pages of one site: the same footer under different prose
    prose = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(103)]
    documents = spark.createDataFrame([(i, f"{t}\n\nHome |  Contact", "en", "site", 0) for i, t in enumerate(prose)], "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r for r in apply_quality_rules(spark, documents, str(tmp_path)).collect()}
    assert {i: r.text for i, r in got.items()} == {i: t + "\n" + "\nHome |  Contact" * (i == 0) for i, t in enumerate(prose)}
    assert all(r.n_chars == len(r.text) for r in got.values()) and list(got[0].asDict()) == documents.columns


def test_contamination_matches_brute_force(spark, corpus):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(i, " ".join((t or "").split()[5:40]).title() if i % 2 else t) for i, t in corpus[:24]] + [(900, "one"), (901, "oak oak"), (902, None), (903, "!?"), (900, "one")]
    documents = spark.createDataFrame([(i, t, 1) for i, t in corpus], "doc_id long, text string, item_id int").repartition(3)
    got = {r.doc_id: r for r in contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()}
    windows = defaultdict(set)
    for item_id, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(str(item_id))
    for doc_id, text in corpus:
        w, hit, found = split(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if names := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)), doc_id


@pytest.mark.parametrize("run", [line_quality, lambda d: contamination(d, d.selectExpr("doc_id as item_id", "text"))])
def test_empty(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
