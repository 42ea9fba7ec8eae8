import re
from collections import Counter

from lossrun.llm.byte_repeats import remove_repeated_bytes
from lossrun.llm.word_repeats import remove_repeated_passages


def words_left(corpus, length):
    """Brute force: walk all windows in order and remember every one seen."""
    seen, out = set(), {}
    for doc_id, text in sorted(corpus):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def bytes_left(corpus, length):
    """Brute force: count all strings of the length, then cut those found twice."""
    counts = Counter()
    data = {doc_id: (text or "").encode() for doc_id, text in corpus}
    for x in data.values():
        counts.update(x[i : i + length] for i in range(len(x) - length + 1))
    out = {}
    for doc_id, x in data.items():
        gone = [False] * len(x)
        for i in range(len(x) - length + 1):
            if counts[x[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(x), sum(gone), spans, bytes(b for b, g in zip(x, gone) if not g))
    return out


def test_passages_match_brute_force(documents, corpus):
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in remove_repeated_passages(documents).collect()}
    assert got == words_left(corpus, 20)


def test_bytes_match_brute_force(documents, corpus):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(documents).collect()}
    assert got == bytes_left(corpus, 200)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, id string, start string, anchor int, spans int"
    for run in (remove_repeated_passages, remove_repeated_bytes):
        assert run(spark.createDataFrame([], schema)).count() == 0
        text = "word " * 60
        rows = run(spark.createDataFrame([(1, text, "a", "b", 1, 2), (2, None, None, None, None, None)], schema)).collect()
        assert {r.doc_id: r.n_removed > 0 for r in rows} == {1: True, 2: False}
