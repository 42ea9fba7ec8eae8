"""Find phrases whose words belong together, by relational set-oriented mining.

The relation of occurrences says which frequent phrase begins at each place of the corpus.
It is stored sorted by place. Joining it with itself, one place on, gives the occurrences of
all phrases one word longer whose two shorter parts are frequent; these are grouped and
counted, and only frequent groups stay in the relation that the next length starts from.

The relation is stored in slices of about a million places, as arrays. A slice joins with
itself in memory, and sends one row for each different phrase, with its count, to the
shuffle. A phrase is known by where it first occurs, so equality never rests on hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.llm.arrays import SLICE_BYTES
from lossrun.llm.scratch import Scratch

SLICE_WORDS = 1 << 20
PLACE_BITS = 28
"""Bits of an address that give the place in its slice; the others number the slice."""

_KIND = np.full(256, 2, np.uint8)  # 2: part of a word, 1: blank, 0: end of a piece
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\v\f\r")] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

GROUP = "n long, address long"
RELATION = "slice long, codes binary"


def _numbered(keys: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the different keys in order of appearance: each key's number, where each number first occurs, and how often."""
    codes = keys.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    return codes, first, np.bincount(codes, minlength=len(first))


def _parts(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut text into parts of about ``SLICE_BYTES`` that begin and end with whole pieces."""
    at = 0
    while at < len(data):
        to, width = min(len(data), at + SLICE_BYTES), SLICE_BYTES
        while to < len(data):
            ends = np.flatnonzero(_KIND[data[to - width : to]] == 0)
            if len(ends):
                to += int(ends[-1]) + 1 - width
                break
            to = min(len(data), to + width)
        yield at, to
        at = to


def _words(data: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of a part in lower case, where each begins, and whether it is the first of its piece."""
    kind = _KIND[data]
    inside = kind == 2
    start = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    letters = np.concatenate(([0], np.cumsum(inside, dtype=np.int32)))
    offsets = np.append(letters[start], letters[-1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])])
    ended = np.cumsum(kind == 0, dtype=np.int32)[start]
    return words, start, np.diff(ended, prepend=-1) > 0


def _word_slices(slice_words: int):
    def run(batches):
        number, held, size, langs = TaskContext.get().partitionId() << 15, [], 0, {}
        for batch in batches:
            if not len(batch):
                continue
            texts = batch.column(1).cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            lang = np.array([langs.setdefault(x, len(langs)) for x in batch.column(0).to_pylist()], np.int32)
            for at, to in _parts(data):
                words, start, first = _words(data[at:to])
                held.append((words, lang[np.searchsorted(offsets - offsets[0], start + at, "right") - 1], first))
                size += len(words)
                if size >= slice_words:
                    yield _word_slice(number, held, list(langs))
                    number, held, size = number + 1, [], 0
        if size:
            yield _word_slice(number, held, list(langs))

    return run


def _word_slice(number: int, held: list, langs: list[str]) -> pa.RecordBatch:
    words = pa.concat_arrays([w for w, _, _ in held])
    word, _, _ = _numbered(words)
    lang = np.concatenate([x for _, x, _ in held])
    codes, first, n = _numbered(pa.array(lang * (word.max() + 1) + word))
    # a place of its own between two pieces keeps their words from being neighbours
    place = np.cumsum(np.concatenate([x for _, _, x in held]) + 1) - 1
    relation = np.zeros(place[-1] + 1, np.uint32)
    relation[place] = codes + 1
    column = lambda values: pa.array([values])
    return pa.RecordBatch.from_pydict({
        "slice": column(number), "codes": column(relation.tobytes()),
        "langs": column([langs[i] for i in lang[first]]), "words": column(words.take(pa.array(first)).to_pylist()),
        "counts": column(n.tolist()), "addresses": column(((number << PLACE_BITS) + place[first]).tolist()),
    })


def _adjacent(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join a slice of the relation with itself, one place on: its next codes, where each first occurs, and how often."""
    place = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
    pairs, first, n = _numbered(pa.array(codes[place].astype(np.int64) << 32 | codes[place + 1]))
    longer = np.zeros(len(codes), np.uint32)
    longer[place] = pairs + 1
    return longer, place[first], n


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, codes, ids in zip(*(batch.column(name).to_pylist() for name in ("slice", "codes", "ids"))):
            codes, ids = np.frombuffer(codes, np.uint32), np.frombuffer(ids, np.int64)
            _, place, n = _adjacent(codes)
            yield pa.RecordBatch.from_pydict({
                "head": ids[codes[place] - 1], "tail": ids[codes[place + 1] - 1], "n": n, "address": (number << PLACE_BITS) + place,
            })


def _kept(longer: bool):
    """Leave only frequent phrases in the relation, after joining it for one more word if ``longer``."""

    def run(batches):
        for batch in batches:
            for number, codes, frequent in zip(*(batch.column(name) for name in ("slice", "codes", "frequent"))):
                codes = np.frombuffer(codes.as_buffer(), np.uint32)
                if longer:
                    codes = _adjacent(codes)[0]
                place, ids = (frequent.values.field(name).to_numpy() for name in ("address", "id"))
                new = np.zeros(int(codes.max()) + 1, np.uint32)
                new[codes[place & ((1 << PLACE_BITS) - 1)]] = np.arange(len(place)) + 1
                yield pa.RecordBatch.from_pydict({"slice": pa.array([number.as_py()]), "codes": [new[codes].tobytes()], "ids": [ids.tobytes()]})

    return run


def frequent_phrases(documents: DataFrame, longest: int = 4, least: int = 30, slice_words: int = SLICE_WORDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language, and the words of each language.

    Columns of the first table: ``id`` (unique among phrases of one size), ``lang``, ``size`` (words), ``phrase``, ``a``
    (occurrences), ``heads`` and ``tails`` (occurrences of its first and last 1, 2, ...
    words), ``head`` and ``tail`` (ids of the phrase without its last and first word); of the
    second: ``lang``, ``n``. See ``collocations`` for what counts as a word.
    """
    scratch = Scratch(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).cast("binary").alias("text"))
    relation = scratch.write(texts.mapInArrow(
        _word_slices(slice_words), f"{RELATION}, langs array<string>, words array<binary>, counts array<long>, addresses array<long>"
    ))
    groups = relation.select(F.inline(F.arrays_zip("langs", "words", "counts", "addresses"))).toDF("lang", "word", "n", "address")
    totals = scratch.write(groups.groupBy("lang").agg(F.sum("n").alias("n")))
    details = None
    for size in range(1, longest + 1):
        same = Window.partitionBy("lang", "word") if size == 1 else Window.partitionBy("head", "tail")
        counted = groups.withColumns({"a": F.sum("n").over(same), "id": F.min("address").over(same)})
        found = scratch.write(counted.where(F.col("a") >= least))
        phrases = found.where("address = id")
        if size == 1:
            word = F.col("word").cast("string")
            rows = phrases.select("id", "lang", word.alias("phrase"), "a", word.alias("last"), *(F.array().cast("array<long>").alias(x) for x in ("heads", "tails")), *(F.lit(None).cast("long").alias(x) for x in ("head", "tail")))
        else:
            head, tail = (details[-1].select(*(F.col(c).alias(f"{side}_{c}") for c in details[-1].columns)) for side in ("head", "tail"))
            rows = phrases.join(head, F.col("head") == F.col("head_id")).join(tail, F.col("tail") == F.col("tail_id")).select(
                "id", F.col("head_lang").alias("lang"), F.concat_ws(" ", "head_phrase", "tail_last").alias("phrase"), "a", F.col("tail_last").alias("last"),
                F.concat("head_heads", F.array("head_a")).alias("heads"), F.concat("tail_tails", F.array("tail_a")).alias("tails"), "head", "tail",
            )
        details = (details or []) + [scratch.write(rows.withColumn("size", F.lit(size)))]
        if size < longest:
            places = found.groupBy(F.shiftright("address", PLACE_BITS).alias("slice")).agg(F.collect_list(F.struct("address", "id")).alias("frequent"))
            kept = scratch.write(relation.select("slice", "codes").join(places, "slice").mapInArrow(_kept(size > 1), f"{RELATION}, ids binary"))
            scratch.drop(relation)
            relation = kept
            groups = relation.mapInArrow(_groups, f"head long, tail long, {GROUP}")
        scratch.drop(found)
    scratch.drop(relation)
    everything = details[0]
    for rows in details[1:]:
        everything = everything.union(rows)
    return everything.drop("last"), totals


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, absorbed: int = 80, top: int = 2000, slice_words: int = SLICE_WORDS) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most often for how often they occur at all.

    Texts are put in lower case (A-Z) and cut into pieces at punctuation and line ends; words
    are what blanks and tabs separate in a piece. Candidates are phrases of 2 to ``longest``
    words that occur ``least`` times. Each is cut in two where this scores lowest:
    2,000,000 times its occurrences over those of both parts, rounded down. A phrase goes
    if some longer one that contains it occurs ``absorbed`` percent as often. Ranks go by
    score, occurrences, then the phrase itself. A null language is ``und``, a null text is
    empty; repeated rows count each time, and other columns are ignored.
    """
    phrases, totals = frequent_phrases(documents, longest, least, slice_words)
    # any longer phrase around another also holds one just a word longer, which is at least as frequent
    around = phrases.select(F.explode(F.array("head", "tail")).alias("id"), (F.col("size") - 1).alias("size"), "a").where("size > 1").groupBy("id", "size").agg(F.max("a").alias("around"))
    cuts = F.expr("""transform(sequence(1, size - 1), k -> struct(
        cast(2000000 * cast(a as decimal(20, 0)) div (heads[k - 1] + tails[size - k - 1]) as long) as score,
        k, heads[k - 1] as l, tails[size - k - 1] as r))""")
    scored = phrases.where("size > 1").join(around, ["id", "size"], "left").where(f"around is null or 100 * around < {absorbed} * a")
    scored = scored.select("lang", "phrase", "a", F.array_min(cuts).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of each share first, so that a language is never sorted whole in one task
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    leading = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the corpus."""
    return collocations(spark.read.parquet(f"{source_dir}/documents.parquet"))
