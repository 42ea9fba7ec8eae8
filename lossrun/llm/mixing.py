"""Mix documents to target domain weights by soft membership.

A classifier trained on a labelled table gives each document a probability for every
domain. Projected least squares then fits a nonnegative rate to each document,
so that the expected tokens of every domain, summed over documents, meet the targets.
A rate is how often to use a document: 0 leaves it out, 2 repeats it. Only the few domain
totals pass through the driver in each step.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.llm.scratch import Scratch

DOMAINS = ("low", "high", "toxic")
TARGETS = {"low": 0.3, "high": 0.7, "toxic": 0.0}


def telling_words(words: DataFrame, most: int) -> list[str]:
    """The ``most`` words whose texts are spread over the domains least like all texts are.

    Every word of ``words`` (columns ``domain`` and ``words``) takes part. Misses of the
    expected number of texts are squared and set against it; the added 5 holds back rare words.
    """
    texts = {r.domain: r["count"] for r in words.groupBy("domain").count().collect()}
    held = words.select("domain", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
    counted = held.agg(F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("domain") == d).alias(f"n{d:.0f}") for d in texts))
    expected = {d: F.col("n") * (n / sum(texts.values())) for d, n in texts.items()}
    telling = sum(((F.col(f"n{d:.0f}") - x) ** 2 / (x + 5) for d, x in expected.items()), F.lit(0.0))
    return [r.word for r in counted.orderBy(telling.desc(), "word").limit(most).select("word").collect()]


def domain_model(documents: DataFrame, labels: DataFrame, rows: int = 20000, vocabulary: int = 1 << 14) -> PipelineModel | list[float]:
    """Train the domain classifier on at most ``rows`` labelled documents, picked by a hash of their id.

    Features are the ``vocabulary`` most telling words. ``labels`` has ``doc_id``, ``quality``
    and ``toxic`` (0 or 1). Rows with a null label or text are not used. Where the labelled
    texts have fewer than two domains, or no words, the model is each domain's share of them.
    """
    domain = F.when(F.col("toxic") == 1, 2.0).when(F.col("quality") == 1, 1.0).when(F.col("quality") == 0, 0.0)
    known = labels.select("doc_id", domain.alias("domain")).dropna().dropDuplicates(["doc_id"])
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    tokenizer = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\s\p{Punct}\d]+")
    scratch = Scratch(documents.sparkSession)
    sample = scratch.write(tokenizer.transform(documents.select("doc_id", "text").dropna().join(picked, "doc_id").select("text", "domain")).drop("text"))
    words = telling_words(sample, vocabulary)
    texts = {r.domain: r["count"] for r in sample.groupBy("domain").count().collect()}
    if len(texts) < 2 or not words:
        return [texts.get(float(i), 0) / max(1, sum(texts.values())) for i in range(len(DOMAINS))]
    counts = CountVectorizerModel.from_vocabulary(words, inputCol="words", outputCol="features").setBinary(True)
    classifier = LogisticRegression(labelCol="domain", probabilityCol="probability", maxIter=40, regParam=0.0005, elasticNetParam=1.0)
    model = PipelineModel([tokenizer, counts, classifier.fit(counts.transform(sample))])
    scratch.drop(sample)
    return model


def domain_posteriors(documents: DataFrame, model: PipelineModel | list[float]) -> DataFrame:
    """``doc_id, n_tokens`` (words) and the probability of each domain, in the order of ``DOMAINS``."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scored, share = (texts, F.array(*map(F.lit, model))) if isinstance(model, list) else (model.transform(texts), vector_to_array("probability"))
    return scored.select(
        "doc_id", F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long").alias("n_tokens"), share.alias("p")
    ).select("doc_id", "n_tokens", *(F.coalesce(F.get("p", F.lit(i)), F.lit(0.0)).alias(f"p_{name}") for i, name in enumerate(DOMAINS)))


def fit_rates(posteriors: DataFrame, targets: dict[str, float], pull: float = 0.003) -> DataFrame:
    """``posteriors`` with a ``rate`` per document, whose expected domain shares meet ``targets``.

    Shares are relative to all tokens of the input, so targets that sum to 1 keep its
    size. Minimized are the squared misses, each relative to the domain's own share of the
    input, so a rare domain counts like a common one, plus ``pull`` times the squared
    distance of the rates from 1, which decides between rates that do equally well and
    bounds them where a target is out of reach. A rate is then 1 less the document's
    probabilities times one weight per domain, cut off at 0. The gradient of these weights
    is scaled by the inverse of the token-weighted domain matrix of the documents in use,
    and steps go on until it vanishes.
    """
    table = Scratch(posteriors.sparkSession).write(posteriors)
    p = [F.col(f"p_{name}") for name in DOMAINS]
    total, *tokens = table.agg(F.sum("n_tokens"), *(F.sum(F.col("n_tokens") * x) for x in p)).first()
    if not total:
        return table.withColumn("rate", F.lit(1.0))
    share = np.array(tokens) / total
    present = np.flatnonzero(share > 0)
    share, p = share[present], [p[i] for i in present]
    wanted = np.array([targets[DOMAINS[i]] for i in present])
    size = len(present)

    def rate(weights: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), F.lit(1.0) - sum(x * float(w) for x, w in zip(p, weights)))

    def measured(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Value, gradient and matrix of the dual problem, in one pass."""
        used = table.select("*", rate(weights).alias("rate")).where("rate > 0")
        n = F.col("n_tokens")
        sums = used.agg(F.sum(n * F.col("rate") ** 2), *(F.sum(n * F.col("rate") * x) for x in p), *(F.sum(n * x * y) for x in p for y in p)).first()
        sums = np.array([x or 0.0 for x in sums]) / total
        value = sums[0] / 2 + wanted @ weights + pull / 2 * (share * weights) @ weights
        return value, wanted + pull * share * weights - sums[1 : size + 1], sums[size + 1 :].reshape(size, size) + np.diag(pull * share)

    weights = np.zeros(size)
    value, slope, matrix = measured(weights)
    while (np.abs(slope) > 1e-6 * (share + wanted)).any():
        move = -np.linalg.solve(matrix, slope)
        while (new := measured(weights + move))[0] > value + 1e-4 * slope @ move + 1e-12 * (1 + abs(value)):
            move /= 2
        weights = weights + move
        value, slope, matrix = new
    return table.withColumn("rate", rate(weights))


def mixing_rates(documents: DataFrame, labelled: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """Domain probabilities and rate of every document; the classifier learns from ``labelled`` and ``labels``.

    A null text is empty and has 0 tokens. ``doc_id`` must be unique; other columns are ignored.
    """
    if documents.isEmpty():
        kinds = ", ".join(f"p_{name} double" for name in DOMAINS)
        return documents.sparkSession.createDataFrame([], f"doc_id long, n_tokens long, {kinds}, rate double")
    return fit_rates(domain_posteriors(documents, domain_model(labelled, labels)), targets)


def mixing_report(spark, source_dir: str) -> DataFrame:
    """How often to use each document so that toxic text goes and good prose makes up seven tenths."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mixing_rates(documents, documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
