"""Score text with a class-based bigram language model.

A word's probability is that of its class after the class before, times that of the word
within its class. Every word of the training text is put into a class by exchange, which
moves a word to the class that raises the likelihood of that text most. The most frequent
words take turns until the classes settle; all others then join the class in which their
neighbours are likeliest, word by word in parallel. Counts come from the whole training text.

Only tables of bounded size reach the driver: a given number of the most frequent words,
and the bigrams of those that form the classes. Counts and classes of all other words stay
distributed and meet the documents' words in a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.llm import arrays
from lossrun.llm.scratch import Scratch

LENGTHS = 16
"""Lengths that are told apart, for words without a class; the last stands for all longer words."""


def _places(ids: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of every id among the rising ``known``, else -1."""
    if not len(known):
        return np.full(len(ids), -1)
    at = np.searchsorted(known, ids)
    at[at == len(known)] = 0
    return np.where(known[at] == ids, at, -1)


def _with_ends(tokens: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """``tokens`` with an ``end`` after each document, and where each token went."""
    docs = len(first) - 1
    to = np.arange(len(tokens)) + np.repeat(np.arange(docs), np.diff(first))
    whole = np.full(len(tokens) + docs, end)
    whole[to] = tokens
    return whole, to


def _sequence(words: arrays.Words, known: np.ndarray, rank: np.ndarray, clustered: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit of every token and document end, where each word stands among them, and its place among ``known`` (else -1).

    Units are the clustered words by rank, then word lengths, then the end.
    """
    at = _places(words.ids, known)
    unit = clustered + np.minimum(words.end - words.start, LENGTHS) - 1
    top = np.flatnonzero(at >= 0)
    top = top[rank[at[top]] < clustered]
    unit[top] = rank[at[top]]
    return *_with_ends(unit, words.first, clustered + LENGTHS), at


def _word_counts(batches):
    for batch in batches:
        for texts in arrays.text_slices(batch):
            words = arrays.split_words(texts, lower=True)
            ids, first, n = np.unique(words.ids, return_index=True, return_counts=True)
            size = np.minimum(words.end - words.start, LENGTHS)[first]
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(size, pa.int32()), pa.array(n)], ["word", "length", "n"])


def _pair_counts(size: int, sequence):
    """How often each of ``size`` kinds of token follows each other one; ``sequence`` gives the kinds in a slice of texts."""

    def run(batches):
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for texts in arrays.text_slices(batch):
                kinds = sequence(texts)
                pair, n = np.unique(np.concatenate(([size - 1], kinds[:-1])) * size + kinds, return_counts=True)
                total[pair] += n
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    return run


def _pairs(texts: DataFrame, size: int, sequence) -> np.ndarray:
    rows = texts.mapInArrow(_pair_counts(size, sequence), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # at most size ** 2 rows
    total = np.zeros(size * size, np.int64)
    total[rows.column("pair").to_numpy()] = rows.column("n").to_numpy()
    return total.reshape(size, size)


def exchange(bigrams: np.ndarray, words: int, classes: int, sweeps: int = 4) -> np.ndarray:
    """Class of every unit: the first ``words`` units share ``classes``, each other unit has its own."""
    n = bigrams.astype(float)
    group = np.concatenate((np.arange(words) % classes, classes + np.arange(len(n) - words)))
    count = int(group.max()) + 1
    member = np.zeros((len(n), count))
    member[np.arange(len(n)), group] = 1
    table = member.T @ n @ member
    f = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        for w in range(words):
            old, own = group[w], n[w, w]
            after = np.bincount(group, n[w], count)
            before = np.bincount(group, n[:, w], count)
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            down, across, diagonal = table[:classes], table[:, :classes].T, table.diagonal()[:classes]
            near = np.arange(classes)
            gain = (f(down + after) - f(down)).sum(1) + (f(across + before) - f(across)).sum(1)
            gain -= f(diagonal + after[near]) + f(diagonal + before[near]) - f(diagonal)
            gain += f(diagonal + after[near] + before[near] + own)
            for sums, more in ((down.sum(1), after.sum() + own), (across.sum(1), before.sum() + own)):
                gain -= f(sums + more) - f(sums)
            new = int(gain.argmax())
            group[w] = new
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            moved += new != old
        if not moved:
            break
    return group


def _neighbours(known: np.ndarray, rank: np.ndarray, length: np.ndarray, clustered: int, group: np.ndarray):
    """How often every word that is not clustered follows each class, and (counted on from there) precedes it."""
    classes = int(group.max()) + 1
    size = 2 * classes

    def rows(word, length, place, near, n):
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip((word.view(np.int64), length, place, near, n), kinds)], ["word", "length", "place", "near", "n"])

    def run(batches):
        total = np.zeros(len(known) * size, np.int32)  # of the frequent words, which are sent once a task
        for batch in batches:
            for texts in arrays.text_slices(batch):
                words = arrays.split_words(texts, lower=True)
                units, to, at = _sequence(words, known, rank, clustered)
                near = group[units]
                before, after = near[to - 1], classes + near[to + 1]
                often = np.flatnonzero(at >= 0)
                for side in (before, after):
                    np.add.at(total, at[often] * size + side[often], 1)
                rare = np.flatnonzero(at < 0)
                long = np.minimum(words.end - words.start, LENGTHS)[rare]
                one = np.ones(len(rare), np.int64)
                for side in (before, after):
                    yield rows(words.ids[rare], long, -one, side[rare], one)
        total.reshape(-1, size)[rank < clustered] = 0
        seen = np.flatnonzero(total)
        for i in range(0, len(seen), 1 << 18):
            part = seen[i : i + (1 << 18)]
            place = part // size
            yield rows(known[place], length[place], place, part % size, total[part])

    return run


def _join_class(likely: np.ndarray):
    """Give each word the class in which its neighbours are likeliest; ``likely`` has the logarithm by neighbour and class."""
    size = len(likely)

    def run(batches):
        for batch in batches:
            lists = batch.column("near")
            flat = lists.flatten()
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            near = np.bincount(row * size + flat.field(0).to_numpy(), flat.field(1).to_numpy(), len(lists) * size).reshape(-1, size)
            n = near[:, : size // 2].sum(1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(n), pa.array((near @ likely).argmax(1), pa.int32())], ["word", "length", "place", "n", "class"])

    return run


def _rare_words(known: np.ndarray):
    """The different words of each document that are not among ``known``."""

    def run(batches):
        for batch in batches:
            for texts in arrays.text_slices(batch):
                words = arrays.split_words(texts, lower=True)
                rare = np.flatnonzero(_places(words.ids, known) < 0)
                row, ids = np.repeat(np.arange(len(texts.keys)), np.diff(words.first))[rare], words.ids[rare]
                order = np.lexsort((ids, row))
                row, ids = row[order], ids[order]
                new = np.ones(len(ids), bool)
                new[1:] = (row[1:] != row[:-1]) | (ids[1:] != ids[:-1])
                yield pa.RecordBatch.from_arrays([texts.keys.take(pa.array(row[new])), pa.array(ids[new].view(np.int64))], ["doc_id", "word"])

    return run


@dataclass
class _Vocabulary:
    """Counts and classes of the most frequent words, and the class of a word never seen, by its length."""

    known: np.ndarray  # ids, rising
    count: np.ndarray
    group: np.ndarray
    unseen: np.ndarray

    def look_up(self, texts: arrays.Texts) -> tuple[arrays.Words, np.ndarray, np.ndarray]:
        """The words of a slice, how often training text has each, and their classes."""
        words = arrays.split_words(texts, lower=True)
        count = np.zeros(len(words.ids), np.int64)
        group = self.unseen[np.minimum(words.end - words.start, LENGTHS) - 1]
        rare = texts.rows.column("rare").flatten()
        ids, first = np.unique(rare.field(0).to_numpy().view(np.uint64), return_index=True)
        for known, n, classes in ((self.known, self.count, self.group), (ids, rare.field(1).to_numpy()[first], rare.field(2).to_numpy()[first])):
            at = _places(words.ids, known)
            found = np.flatnonzero(at >= 0)
            count[found], group[found] = n[at[found]], classes[at[found]]
        return words, count, group


def _score(vocabulary: _Vocabulary, step: np.ndarray, inside: np.ndarray, all_tokens: int, ends: int):
    """``step``: log10 probability of a class after another; ``inside``: log10 of the divisor of a word's share in its class."""

    def run(batches):
        for batch in batches:
            for texts in arrays.text_slices(batch):
                words, count, group = vocabulary.look_up(texts)
                docs = len(texts.keys)
                row = np.repeat(np.arange(docs), np.diff(words.first))
                classes, _ = _with_ends(group, words.first, len(step) - 1)
                steps = np.add.reduceat(step[np.concatenate(([len(step) - 1], classes[:-1])), classes], words.first[:-1] + np.arange(docs))
                total = lambda x: np.bincount(row, x, docs)
                share, n = np.log10(count + 1.0), np.diff(words.first) + 1
                base = total(share) + np.log10(ends + 1) - n * np.log10(all_tokens)
                known = total(count > 0).astype(np.int64) + (ends > 0)
                columns = [pa.array(x) for x in (n, known, base, total(share - inside[group]) + steps)]
                yield pa.RecordBatch.from_arrays([texts.keys, texts.rows.column("held_out"), *columns], ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(documents: DataFrame, held_out: Column, head: int = 1 << 16, clustered: int = 1000, classes: int = 48) -> DataFrame:
    """Score every document with a model of those for which ``held_out`` (a column) is false.

    Tokens are runs of anything but ASCII white space, with A-Z in lower case, then one
    end per document.
    All words share ``classes``. The ``clustered`` most frequent ones form them, and every other word
    joins one by its neighbours; a word never seen takes the usual class of words of its length that
    were seen once. Counts and classes of the ``head`` most
    frequent go to every task. Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under word frequencies alone, each count and the
    number of kinds raised by one) and ``score`` (under the class model). A null text is
    empty: it has only its end. Rows that share a ``doc_id`` get the sums over all of them. Without training text all words are equally unknown.
    """
    scratch = Scratch(documents.sparkSession)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"), held_out.alias("held_out"))
    training = texts.where("not held_out").select("doc_id", "text")
    counts = scratch.write(training.mapInArrow(_word_counts, "word long, length int, n long").groupBy("word", "length").agg(F.sum("n").alias("n")))
    kinds = counts.count()
    top = counts.orderBy(F.desc("n"), "word").limit(head).toArrow()
    scratch.drop(counts)
    ids, length, count = (top.column(c).to_numpy() for c in ("word", "length", "n"))
    rank = np.argsort(ids.view(np.uint64))
    known, length, count = ids.view(np.uint64)[rank], length[rank], count[rank]

    bigrams = _pairs(training, clustered + LENGTHS + 1, lambda texts: _sequence(arrays.split_words(texts, lower=True), known, rank, clustered)[0])
    group = exchange(bigrams, clustered, classes)
    member = np.zeros((len(bigrams), int(group.max()) + 1))
    member[np.arange(len(bigrams)), group] = 1
    table = member.T @ bigrams @ member + 0.5
    likely = np.log(np.concatenate((table / table.sum(0), (table / table.sum(1, keepdims=True)).T))[:, :classes])

    near = training.mapInArrow(_neighbours(known, rank, length, clustered, group), "word long, length int, place int, near int, n long")
    near = near.repartition("word").groupBy("word", "length", "place", "near").agg(F.sum("n").alias("n"))
    near = near.groupBy("word", "length", "place").agg(F.collect_list(F.struct("near", "n")).alias("near"))  # at most two entries a class
    classed = scratch.write(near.mapInArrow(_join_class(likely), "word long, length int, place int, n long, class int"))

    own = np.where(rank < clustered, group[np.minimum(rank, clustered - 1)], 0)
    joined = classed.where("place >= 0").select("place", "class").toArrow()  # at most ``head`` rows
    own[joined.column("place").to_numpy()] = joined.column("class").to_numpy()
    members = np.bincount(own[rank < clustered], minlength=classes)
    once = np.zeros((LENGTHS, classes), np.int64)
    for size, joined_class, n, n_once in classed.groupBy("length", "class").agg(F.count("*"), F.count_if(F.col("n") == 1)).collect():
        members[joined_class] += n
        once[size - 1, joined_class] = n_once
    vocabulary = _Vocabulary(known, count, own, once.argmax(1))

    rare = texts.select("doc_id", "text").mapInArrow(_rare_words(known), "doc_id long, word long")
    rare = rare.join(classed.where("place < 0").select("word", "n", "class"), "word").groupBy("doc_id").agg(F.collect_list(F.struct("word", "n", "class")).alias("rare"))
    rare = scratch.write(rare)  # its shuffles are gone before the texts are shuffled
    scratch.drop(classed)
    whole = scratch.write(texts.join(rare, "doc_id", "left"))
    scratch.drop(rare)

    def sequence(texts: arrays.Texts) -> np.ndarray:
        words, _, group = vocabulary.look_up(texts)
        return _with_ends(group, words.first, classes)[0]

    table = _pairs(whole.where("not held_out"), classes + 1, sequence)
    step = np.log10((table + 0.5) / (table.sum(1, keepdims=True) + 0.5 * (classes + 1)))
    inside = np.log10(table.sum(0)[:classes] + members + 1)
    tokens, ends = int(table.sum()), int(table[:, -1].sum())
    scored = whole.mapInArrow(
        _score(vocabulary, step, inside, tokens + kinds + (ends > 0) + 1, ends),
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double",
    )
    document = Window.partitionBy("doc_id")
    scored = scored.withColumns({c: F.sum(c).over(document) for c in ("n_tokens", "n_known", "base_score", "score")})
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def score_report(spark, source_dir: str) -> DataFrame:
    """How likely each document is, by a model that has not seen one document in seven."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), held_out)
