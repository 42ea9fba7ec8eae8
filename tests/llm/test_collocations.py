import random
import re
from collections import Counter

import numpy as np
import pytest

from lossrun.llm import collocations as C


def strongest(rows, longest, least, absorbed, top):
    """Brute force: count every phrase of every piece."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
    out = {}
    for (lang, p), a in frequent.items():
        if any(x == lang and len(q) > len(p) and inside(p, q) and 100 * b >= absorbed * a for (x, q), b in frequent.items()):
            continue
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k in range(1, len(p)) for l, r in [(counts[lang, p[:k]], counts[lang, p[k:]])])
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return sorted((lang, i + 1, p.decode(), -a, l, r, totals[lang], -score) for lang, found in out.items() for i, (score, a, p, l, r) in enumerate(sorted(found)[:top]))


@pytest.mark.parametrize("slice_words", [400, 1 << 21])
def test_collocations_match_brute_force(spark, slice_words):
    rng = random.Random(3)
    words = "new York city of the old Über été x".split()
    fixed = ["New York City", "the city of", "old  old old", "of\tthe", "x." * 9, "a b c d e"]
    rows = []
    for _ in range(150):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randint(0, 30))]
        rows.append((rng.choice(["en", "fr", None, "und"]), "".join(p + rng.choice([" ", " ", " ", ", ", "\n", "\t"]) for p in parts)))
    rows += [("en", None), ("en", ""), (None, " ..\n"), ("de", "z " * 300), *rows[:20]]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, id int, n string").repartition(3)
    for longest, least, top in ((4, 6, 50), (3, 2, 7)):
        got = sorted(tuple(r) for r in C.collocations(table, longest, least, top=top, slice_words=slice_words).collect())
        assert got == strongest(rows, longest, least, 80, top)


def test_parts_hold_whole_pieces(monkeypatch):
    monkeypatch.setattr(C, "SLICE_BYTES", 16)
    text = b"one two. three" + b" very long piece" * 5 + b"\n\n" + b"a,b;c " * 9 + b"\n"
    parts = list(C._parts(np.frombuffer(text, np.uint8)))
    assert b"".join(text[a:b] for a, b in parts) == text and len(parts) > 4
    assert all(text[b - 1] in b".,;:!?\n" for _, b in parts)


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
