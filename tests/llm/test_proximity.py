from collections import Counter

from lossrun.llm.phrase_index import contamination_report, proximity_matches

# Made-up documents and benchmark items for the test.
TEXTS = [
    (1, "a red fox met the grey owl near a mill"), (2, "Owl! the mill was red; the fox the the the the the the the owl"), (3, None), (4, ""),
    (5, "fox fox fox mill owl red the the fox"), (6, "the the the"), (7, "red " + "the " * 3000 + "fox owl mill"),
]
ITEMS = [("i1", "The red fox, the owl and the mill"), ("i2", "the"), ("i3", "fox the unicorn"), ("i4", None), ("i5", ""), ("i1", "The red fox, the owl and the mill"), ("i6", "mill owl")]


def _words(text):
    return "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()


def _expected(terms, enough, within):
    texts = [(i, _words(t)) for i, t in TEXTS]
    often = Counter(w for _, words in texts for w in words)
    found = set()
    for item, text in ITEMS:
        last = max(len(_words(text)) - within, 0)
        for passage in {*range(0, last + 1, max(within // 2, 1)), last}:
            own = set(_words(text)[passage : passage + within])
            rarest = sorted(own & set(often), key=lambda w: (often[w], w))[:terms]
            needed = min(len(own), enough)
            for doc, words in texts:
                for end, word in enumerate(words):
                    if word in rarest and needed:
                        latest = sorted((max(i for i in range(end + 1) if words[i] == r) for r in rarest if r in words[: end + 1]), reverse=True)
                        if len(latest) >= needed and end + 1 - latest[needed - 1] <= within:
                            found.add((doc, item, latest[needed - 1], end + 1))
    return found


def test_rare_terms_close_together(spark):
    documents = spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, item_id string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    for setting in ((3, 3, 6), (3, 2, 3), (5, 4, 4000), (5, 4, 12)):
        got = [tuple(r) for r in proximity_matches(documents, items, *setting).collect()]
        assert len(got) == len(set(got)) and set(got) == _expected(*setting)
    assert proximity_matches(documents.limit(0), items).count() == proximity_matches(documents, items.limit(0)).count() == 0


def test_report_names_reworded_items(spark, tmp_path):
    # made-up passage, reworded in one document, with one term that no document holds
    item = "the quick heron dives beneath a frozen harbour while lanterns flicker over silent unpronounceable boats"
    texts = [(1, "over silent boats lanterns flicker and beneath the frozen harbour a heron dives"), (2, "a heron sleeps " + "and " * 50 + "lanterns"), (3, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: (r.n_hit, r.n_near_items, r.near_items) for r in contamination_report(spark, str(tmp_path)).collect()}
    assert rows == {1: (0, 1, "q1"), 2: (0, 0, ""), 3: (0, 0, "")}
