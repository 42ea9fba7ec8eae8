"""Find licence notices in documents by an exact set-similarity join with notice templates.

A text block matches a template if it holds at least a given share of the template's
distinct words. Blocks are lines and, for notices wrapped over several lines, runs of as
many words as the template has. Template words are ordered by how often the whole corpus uses
them, rarest first. A match must share one of a template's first few words (prefix
filter), be long enough (length filter) and have enough words left after the first shared
one (positional filter), so almost every block is rejected with one lookup.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
"""Word sequences that name a licence wherever they stand, with their labels."""

TEMPLATES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("reserved", "copyright all rights reserved"),
)
"""Notices in lower case without punctuation, each with its label."""

_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c == 10 or 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
COLUMNS = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, blocks array<struct<line:int,label:string,containment:double>>"
)


def _count_words(vocabulary: frozenset[bytes]):
    def run(batches):
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(w for w in (text.as_py() or b"").translate(_WORD_BYTES).split() if w in vocabulary)
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

    return run


def _phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    line = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at = line.find(wanted)
        while at >= 0:
            places.append((line.count(b" ", 0, at), label))
            at = line.find(wanted, at + 1)
    return places


def _scan(ordered: list[tuple[str, list[bytes]]], lengths: list[int], threshold: float):
    needed = [math.ceil(threshold * len(words) - 1e-9) for _, words in ordered]
    index: dict[bytes, list[tuple[int, int]]] = {}
    for t, (_, words) in enumerate(ordered):
        for position, word in enumerate(words[: len(words) - needed[t] + 1]):
            index.setdefault(word, []).append((t, position))
    sets = [frozenset(words) for _, words in ordered]

    def matches(words: list[bytes]):
        if index.keys().isdisjoint(words):
            return
        block, tried = set(words), set()
        for t, position in sorted(x for word in block & index.keys() for x in index[word]):
            if t in tried or len(block) < needed[t]:
                continue
            tried.add(t)
            if len(sets[t]) - position >= needed[t] and (shared := len(sets[t] & block)) >= needed[t]:
                yield t, shared / len(sets[t])

    def wrapped(words: list[bytes], line: list[int], whole: set[tuple[int, int]]):
        """Best run of each notice that crosses a line break, unless one of its lines is a match by itself."""
        places: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            for t, _ in index.get(word, ()):
                places.setdefault(t, []).append(i)
        for t, at in places.items():
            size, done, best = lengths[t], 0, None
            for i in at:
                for start in range(max(done, i - size + 1), i + 1):
                    done, end = start + 1, min(start + size, len(words))
                    if line[start] == line[end - 1] or (shared := len(sets[t].intersection(words[start:end]))) < needed[t]:
                        continue
                    if any((n, t) in whole for n in range(line[start], line[end - 1] + 1)):
                        continue
                    if best and start >= best[1] + size:
                        yield line[best[1]], t, best[0] / len(sets[t])
                        best = None
                    if not best or shared > best[0]:
                        best = shared, start
            if best:
                yield line[best[1]], t, best[0] / len(sets[t])

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                plain = (text.as_py() or b"").translate(_WORD_BYTES)
                words = plain.split()
                base = _phrase_places(words)
                lines = [line.split() for line in plain.split(b"\n")]
                found = [(i, t, c) for i, line in enumerate(lines) for t, c in matches(line)]
                if len(lines) > 1 and not index.keys().isdisjoint(words):
                    found += wrapped(words, [i for i, line in enumerate(lines) for _ in line], {(i, t) for i, t, _ in found})
                blocks = [{"line": i, "label": ordered[t][0], "containment": c} for i, t, c in sorted(found, key=lambda f: f[0])]
                names = {label for _, label in base}
                rows.append({
                    "doc_id": doc_id.as_py(), "n_words": len(words), "n_base": len(base),
                    "first_word": min(base)[0] if base else None, "last_word": max(base)[0] if base else None,
                    "base_labels": ",".join(sorted(names)), "labels": ",".join(sorted(names | {b["label"] for b in blocks})),
                    "score": max([float(bool(base)), *(b["containment"] for b in blocks)]), "blocks": blocks,
                })
            yield pa.RecordBatch.from_pylist(rows, _schema())

    return run


def _schema() -> pa.Schema:
    block = pa.struct([("line", pa.int32()), ("label", pa.string()), ("containment", pa.float64())])
    whole, text = pa.int64(), pa.string()
    return pa.schema([
        ("doc_id", whole), ("n_words", whole), ("n_base", whole), ("first_word", whole), ("last_word", whole),
        ("base_labels", text), ("labels", text), ("score", pa.float64()), ("blocks", pa.list_(block)),
    ])


def scan_licenses(documents: DataFrame, templates=TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Licence phrases and notices of every document.

    ``blocks`` lists each line that holds at least ``threshold`` of a template's words, and
    each notice wrapped over several lines by the line where it begins.
    ``n_base``, ``first_word`` and ``last_word`` describe the places of ``PHRASES``
    (null if none); ``labels`` joins the labels of both; ``score`` is 1 with a phrase,
    else the best containment, else 0. A null text is empty: it has no words and empty
    labels. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    vocabulary = frozenset(w.encode() for _, t in templates for w in t.split())
    counts = texts.select("text").mapInArrow(_count_words(vocabulary), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    often = {bytes(r.word): r.n for r in counts.collect()}  # at most one row per template word
    ordered = [(label, sorted({w.encode() for w in t.split()}, key=lambda w: (often.get(w, 0), w))) for label, t in templates]
    return texts.mapInArrow(_scan(ordered, [len(t.split()) for _, t in templates], threshold), COLUMNS)


def license_report(spark, source_dir: str) -> DataFrame:
    """Which licences each document states, and where."""
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
