import random

import pytest

WORDS = "ash birch cedar elm fir oak pine rowan yew larch".split()


@pytest.fixture(scope="session")
def corpus():
    """Made-up documents: random prose, shared passages, copies, repeats within a text, and odd rows."""
    rng = random.Random(7)
    vocabulary = [a + b for a in WORDS for b in WORDS] + ["Ünïcödé", "naïve", "x" * 300]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passages = [prose(rng.randint(25, 60)) for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [prose(rng.randint(1, 70))]
        for _ in range(rng.randint(0, 2)):
            parts += [rng.choice(passages), prose(rng.randint(0, 30))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    texts += texts[:10]
    for text in texts[10:20]:
        words = text.split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \n\t", "one", "oak " * 500, "oak " * 19, prose(5000), passages[0], passages[0]]
    rng.shuffle(texts)
    return [(i * 3 + 1, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, "doc_id long, text string").repartition(5)
