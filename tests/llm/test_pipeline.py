import random

from corpus_pipeline import mix_to_targets


def test_common_clean_text_stays(spark, tmp_path):
    # made-up texts: four fifths plain adverts, some essays, a few insults
    rng = random.Random(3)
    words = {"low": "cheap offer deal sale", "high": "theorem history essay proof", "toxic": "idiot scum vermin trash"}
    kinds = ["toxic" if i % 20 == 0 else "high" if i % 20 < 4 else "low" for i in range(400)]
    rows = [(i, " ".join(rng.choice(words[k].split()) for _ in range(30))) for i, k in enumerate(kinds)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(k == "high"), int(k == "toxic")) for i, k in enumerate(kinds)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r.rate for r in mix_to_targets(spark, documents, str(tmp_path)).collect()}
    assert set(got) == {i for i, k in enumerate(kinds) if k != "toxic"}
    assert all(0 < got[i] < 0.5 for i in got if kinds[i] == "low")
