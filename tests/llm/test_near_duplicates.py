import random

import pytest

from lossrun.llm import near_duplicates
from lossrun.llm.components import smallest_reachable


def reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("cell", [2048, 7])
def test_groups_match_all_pairs(spark, corpus, cell, monkeypatch):
    rng = random.Random(3)
    texts = dict(corpus)
    base = next(t for t in texts.values() if t and 150 < len(t.split()) < 400).split()
    for i in range(40):
        words = list(base)
        for _ in range(rng.randint(0, 12)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
        texts[5000 + i] = " ".join(words).upper() if i % 5 == 0 else " ".join(words)
    sets = {}
    for i, text in texts.items():
        words = [w.lower() if w.isascii() else "".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").split()]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = reachable(sets, links)
    monkeypatch.setattr(near_duplicates, "CELL", cell)
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_chain_and_empty(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 98), (7, 7)]
    got = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 98: 98, 99: 98, 100: 98}
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
