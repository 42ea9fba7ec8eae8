"""Find benchmark passages in training documents with a positional inverted index.

The index stores where each selected term stands in the documents. A benchmark phrase is
looked up by its two rarest terms: their position lists, shifted by the terms' offsets
in the phrase, are intersected, and only the documents left are compared word by word.
Which terms are rare is counted over the whole corpus. Reworded passages are found by
proximity: most of a passage's rarest terms standing close together, in any order.
Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.llm.scratch import Scratch

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RUN = "coalesce(nullif(array_position(zip_with({0}, {1}, (x, y) -> coalesce(x = y, false)), false), 0) - 1, size({0}))"


def _words(text: str) -> F.Column:
    """Runs of letters, digits and anything beyond ASCII, A-Z in lower case; none for a null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda w: w != "")


def _numbered_items(benchmark: DataFrame) -> DataFrame:
    """The different items that have words, each with a number of its own."""
    items = benchmark.select("item_id", _words("text").alias("item")).distinct().where("size(item) > 0")
    return items.select(F.monotonically_increasing_id().alias("number"), "item_id", "item")


def _term_counts(texts: DataFrame, items: DataFrame) -> DataFrame:
    """How often the documents hold each term of the items; terms they lack are left out."""
    terms = items.select(F.explode("item").alias("term")).distinct()
    return texts.select(F.explode("words").alias("term")).join(terms, "term").groupBy("term").count()


def counted_items(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The benchmark's items and how often the documents hold each of their terms, both written.

    Every search below needs them; give them to several searches to count only once.
    """
    scratch = Scratch(documents.sparkSession)
    items = scratch.write(_numbered_items(benchmark))
    return items, scratch.write(_term_counts(documents.select(_words("text").alias("words")), items))


def phrase_matches(documents: DataFrame, benchmark: DataFrame, length: int = 13, counted: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Runs of words that a document and a benchmark item have in common.

    Returns ``doc_id, item_id, start, end``: word positions in the document, the end
    exclusive, of every run that covers a window of ``length`` item words (all words of a
    shorter item). Runs can overlap or repeat. ``doc_id`` must be unique.
    """
    scratch = Scratch(documents.sparkSession)
    texts = documents.select("doc_id", _words("text").alias("words"))
    items, counts = counted or counted_items(documents, benchmark)

    # the two rarest terms of every window, as places in the item
    windows = items.select("number", "item", F.explode(F.expr(f"sequence(0, greatest(size(item) - {length}, 0))")).alias("window"))
    slots = windows.select("number", "window", F.posexplode(F.expr(f"slice(item, window + 1, {length})")).alias("offset", "term"))
    rare = slots.join(counts, "term", "left").groupBy("number", "window").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term"))).alias("by"),
    )  # at most one entry per word of a window
    pairs = rare.where("by[0].count > 0").select(
        "number", F.expr("window + by[0].offset").alias("at"), F.expr("by[0].term").alias("term"),
        F.expr("coalesce(get(by, 1), by[0]).term").alias("other"), F.expr("coalesce(get(by, 1), by[0]).offset - by[0].offset").alias("shift"),
    ).distinct()
    pairs = scratch.write(pairs)

    wanted = pairs.select("term").union(pairs.select("other")).distinct()
    postings = scratch.write(texts.select("doc_id", F.posexplode("words").alias("pos", "term")).join(wanted, "term"))
    second = postings.select("doc_id", F.col("pos").alias("other_pos"), F.col("term").alias("other"))
    starts = postings.join(pairs, "term").withColumn("other_pos", F.expr("pos + shift"))
    met = starts.join(second, ["doc_id", "other", "other_pos"], "left_semi").select("doc_id", "number", "pos", "at").distinct()

    places = scratch.write(met.join(items, "number").select("doc_id", "item_id", "item", "pos", "at"))
    grouped = places.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item", "pos", "at")).alias("places"))
    reach = length - 1
    back = lambda words, at: f"reverse(slice({words}, greatest({at} - {reach}, 0) + 1, least({at}, {reach})))"
    ahead = lambda words, at: f"slice({words}, {at} + 1, {length})"
    run = F.expr(
        "transform(places, p -> struct(p.item_id as item_id, size(p.item) as n, "
        f"p.pos - {_RUN.format(back('words', 'p.pos'), back('p.item', 'p.at'))} as start, "
        f"p.pos + {_RUN.format(ahead('words', 'p.pos'), ahead('p.item', 'p.at'))} as end))"
    )
    found = documents.select("doc_id", "text").join(grouped, "doc_id").select("doc_id", _words("text").alias("words"), "places")
    runs = found.select("doc_id", F.explode(run).alias("r")).select("doc_id", "r.*")
    return runs.where(f"end - start >= least(n, {length})").select("doc_id", "item_id", F.col("start").cast("int"), F.col("end").cast("int"))


def proximity_matches(
    documents: DataFrame, benchmark: DataFrame, terms: int = 5, enough: int = 4, within: int = 25, counted: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Places where most of the rare terms of a benchmark passage stand close together, in any order.

    An item is cut into passages of ``within`` words, which overlap by half. Of the ``terms``
    rarest terms of a passage, among those that the documents hold, ``enough`` must stand
    within ``within`` words; a passage of fewer different terms needs them all.
    Returns ``doc_id, item_id, start, end``: for every such word that completes a group, the
    shortest span that ends with it, in word positions, the end exclusive. Null texts have
    no words. ``doc_id`` must be unique.
    """
    scratch = Scratch(documents.sparkSession)
    texts = documents.select("doc_id", _words("text").alias("words"))
    items, counts = counted or counted_items(documents, benchmark)
    last = f"greatest(size(item) - {within}, 0)"
    starts = F.explode(F.expr(f"array_union(sequence(0, {last}, {max(within // 2, 1)}), array({last}))"))
    passages = items.select("number", "item_id", "item", starts.alias("passage")).select(
        "number", "item_id", "passage", F.expr(f"array_distinct(slice(item, passage + 1, {within}))").alias("passage_terms")
    )
    known = passages.select("number", "item_id", "passage", F.least(F.size("passage_terms"), F.lit(enough)).alias("needed"), F.explode("passage_terms").alias("term")).join(counts, "term")
    by_count = F.sort_array(F.collect_list(F.struct("count", "term")))  # at most the words of one passage
    rarest = known.groupBy("number", "item_id", "passage", "needed").agg(F.slice(by_count, 1, terms).alias("rarest")).where("size(rarest) >= needed")
    wanted = rarest.select("number", "item_id", "passage", "needed", F.posexplode("rarest.term").alias("slot", "term"))

    places = texts.select("doc_id", F.posexplode("words").alias("pos", "term")).join(scratch.write(wanted), "term")
    so_far = Window.partitionBy("doc_id", "number", "passage").orderBy("pos")
    latest = F.array(*(F.last(F.when(F.col("slot") == i, F.col("pos")), ignorenulls=True).over(so_far) for i in range(terms)))
    spans = places.select("doc_id", "item_id", "needed", "pos", F.sort_array(F.array_compact(latest), asc=False).alias("latest")).where("size(latest) >= needed")
    return spans.select("doc_id", "item_id", F.expr("latest[needed - 1]").alias("start"), F.expr("pos + 1").alias("end")).where(f"end - start <= {within}").distinct()


def contamination(
    documents: DataFrame, benchmark: DataFrame, length: int = 13, share: float = 0.05, counted: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """How much of each document stands in the benchmark, and whether that is too much.

    A word is hit if it lies in any common run of ``phrase_matches``. A document is
    contaminated if words are hit and they make up ``share`` of it or more. A null text
    has no words; ``items`` lists the matching items as sorted strings.
    """
    scratch = Scratch(documents.sparkSession)
    runs = phrase_matches(documents, benchmark, length, counted).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    union = "aggregate(runs, struct(0L as n, 0 as upto), (a, r) -> struct(a.n + greatest(0, r.end - greatest(r.start, a.upto)) as n, greatest(a.upto, r.end) as upto), a -> a.n)"
    hits = scratch.write(runs.select("doc_id", F.expr(union).alias("n_hit"), "items"))
    counted = documents.select("doc_id", F.size(_words("text")).cast("long").alias("n_words"))
    return counted.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.round(share * F.col("n_words"), 9)))


def contamination_report(spark, source_dir: str) -> DataFrame:
    """Benchmark words and items in each document, and the items of which it seems to hold a reworded passage."""
    documents, benchmark = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    counted = counted_items(documents, benchmark)
    near = proximity_matches(documents, benchmark, counted=counted).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("near"))
    near_items = F.coalesce("near", F.array().cast("array<string>"))
    return contamination(documents, benchmark, counted=counted).join(near, "doc_id", "left").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.size(near_items).cast("long").alias("n_near_items"), F.array_join(near_items, ",").alias("near_items"),
    )
