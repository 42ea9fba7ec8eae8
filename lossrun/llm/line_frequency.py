"""Quality rules for web text, with boilerplate found by cross-document line frequency.

Lines that very many documents of one host share are boilerplate. They are removed from
every document but the first that holds them, and a document of which little is left is
rejected. Everything is a Spark expression; each text is read twice, to count and to cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm.scratch import Scratch

_SPACE = r"[\\x20\\x09-\\x0D]+"
_PLAIN = f"trim(regexp_replace(l, '{_SPACE}', ' '))"
_LINE = f"xxhash64(lower({_PLAIN}))"


def _repeat_words() -> str:
    """Words inside a 3-word window that the text holds twice or more.

    Window hashes are sorted with their positions in the low bits; equal neighbours are
    repeats. ``let`` binds a value once for the expression that uses it.
    """
    let = lambda name, value, body: f"transform(array({value}), {name} -> {body})[0]"
    bits = "(1 + int(log2(size(words))))"
    grams = "transform(words, (w, i) -> if(i + 2 < size(words), xxhash64(w, words[i + 1], words[i + 2]), null))"
    places = "transform(slice(g, 1, greatest(size(g) - 2, 0)), (h, i) -> shiftleft(shiftright(h, bits), bits) + i)"
    place = "cast({0} - shiftleft(shiftright({0}, bits), bits) as int)"
    same = "(g[" + place.format("x") + "] = g[" + place.format("s[{0}]") + "])"
    found = f"transform(filter(s, (x, i) -> (i > 0 and {same.format('i - 1')}) or (i + 1 < size(s) and {same.format('i + 1')})), x -> {place.format('x')})"
    covered = "aggregate(p, struct(0L as n, -3 as last), (a, x) -> struct(a.n + least(3, x - a.last) as n, x as last), a -> a.n)"
    body = let("s", f"sort_array({places})", let("p", f"sort_array({found})", covered))
    return let("bits", bits, let("g", grams, f"if(size(array_distinct(slice(g, 1, greatest(size(g) - 2, 0)))) >= size(g) - 2, 0L, {body})"))


def line_quality(documents: DataFrame, host: str = "source", limit: int = 100, depleted: float = 0.8) -> DataFrame:
    """Quality counts of every document, whether it is ``kept``, and its ``text`` without boilerplate.

    A line, compared in lower case with white space collapsed, is boilerplate if more
    than ``limit`` documents of one ``host`` hold it; the document with the smallest
    ``doc_id`` keeps it, from all others' ``text`` it is cut. Documents that lose more than the share ``depleted`` of their
    words are rejected, and so are those under 50 words or with over half of their words
    in repeated 3-word windows (``base_failed``). A null text has no words; a null host is
    a host of its own. All counts are of the text before the cut. ``doc_id`` must be unique;
    other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession)
    texts = documents.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("*", F.expr(f"filter(split(text, '{_SPACE}'), w -> w <> '')").alias("words"), F.expr(r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')").alias("lines"))
    plain = f"transform(lines, l -> struct({_LINE} as line, size(split({_PLAIN}, ' ')) as n))"
    measured = scratch.write(texts.select(
        "doc_id", "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.expr("cast(size(lines) - size(array_distinct(transform(lines, l -> xxhash64(l)))) as long)").alias("n_dup_lines"),
        F.expr(_repeat_words()).alias("n_repeat_words"),
        F.expr(plain).alias("lines"),
    ))
    lines = measured.select("doc_id", "host", F.explode("lines").alias("l")).select("doc_id", "host", "l.line", "l.n")
    once = measured.select("doc_id", "host", F.explode(F.expr("array_distinct(lines.line)")).alias("line"))
    common = once.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first")).where(F.col("documents") > limit)
    lost = lines.join(common, ["host", "line"]).where("doc_id > first").groupBy("doc_id").agg(F.sum("n").alias("n_boilerplate"), F.collect_set("line").alias("cut"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    left = F.expr(rf"array_join(filter(split(text, '\n'), l -> not array_contains(cut, {_LINE})), '\n')")
    return measured.drop("lines", "host").join(lost, "doc_id", "left").join(documents.select("doc_id", "text"), "doc_id").select(
        *(c for c in measured.columns if c not in ("lines", "host")),
        failed.alias("base_failed"),
        (~failed & (F.coalesce("n_boilerplate", F.lit(0)) <= depleted * F.col("n_words"))).alias("kept"),
        F.coalesce("n_boilerplate", F.lit(0)).cast("long").alias("n_boilerplate"),
        F.when(F.col("cut").isNull(), F.col("text")).otherwise(left).alias("text"),
    )


def quality_report(spark, source_dir: str) -> DataFrame:
    """Quality counts, verdict and text without boilerplate of every document."""
    return line_quality(spark.read.parquet(f"{source_dir}/documents.parquet"))
