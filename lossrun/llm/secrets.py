"""Find credentials in text by pattern and by how little they compress.

Known formats are found by pattern. Further strings in a sensitive context are measured:
a compressor primed with common identifiers and the text around the string shows how
many bytes the string adds. Names and prose repeat what is there and add few bytes; random keys add
nearly their own length, and are reported as ``novel``. Private keys in PEM format are measured
as a whole, whatever their number of lines.
"""

from __future__ import annotations

import random
import re
import string
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_LETTERS = string.ascii_letters + string.digits + "+/"
_PEM = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([^-]+)-----END [A-Z ]*PRIVATE KEY-----")
_CONTEXT = ("key", "secret", "token", "passw", "credential", "auth", "bearer", "private")
IDENTIFIERS = (
    "import return function class const public private static string boolean default config settings client server "
    "request response session database connection username account region version timeout endpoint https http www "
    "com org index header content length encoding base64 sha256 uuid object array value number test example "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
)
"""Identifiers that code uses everywhere; strings made of them are not secrets."""

SPANS = "array<struct<kind:string,start:int,end:int>>"


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes that ``candidate`` adds to identifiers and surrounding text, per byte of its own."""
    known = zstandard.ZstdCompressionDict((IDENTIFIERS + around).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False)
    data = candidate.encode()
    return (len(packer.compress(data)) - len(packer.compress(b""))) / len(data)


@lru_cache(maxsize=None)
def random_novelty(length: int) -> float:
    """The novelty of random letters, digits and signs; long strings pack better, as they use few characters."""
    return novelty("".join(random.Random(length).choices(_LETTERS, k=length)), "")


def _is_novel(candidate: str, around: str, least: float) -> bool:
    """Whether ``candidate`` adds at least the share ``least`` of what a random string of about its length would."""
    length = len(candidate)
    return novelty(candidate, around) >= least * min(1.0, random_novelty(max(16, 1 << length.bit_length())))


def _mixed(candidate: str) -> bool:
    """Has digits, and if it is short, letters of both cases too, as keys do and dates or numbers don't."""
    return bool(re.search(r"\d", candidate)) and (len(candidate) >= 20 or bool(re.search("[a-z]", candidate) and re.search("[A-Z]", candidate)))


def find_spans(text: str, least: float = 0.8, reach: int = 60) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret in ``text``, in code points, in order."""
    spans = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if any(word in low for word in _CONTEXT):
        for m in _PEM.finditer(text):
            if _is_novel("".join(m[1].split()), "", least):
                spans.append((m.start(), 3, m.end()))
        for m in _STRING.finditer(text):
            before = text[max(0, m.start() - reach) : m.start()]
            if not _mixed(m[0]) or not any(word in before.lower() for word in _CONTEXT):
                continue
            if any(start < m.end() and m.start() < end for start, _, end in spans):
                continue
            if _is_novel(m[0], before + text[m.end() : m.end() + reach], least):
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _find(least: float, column: str):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": start, "end": end} for start, k, end in find_spans(text.as_py() or "", least)]
                for text in batch.column(batch.schema.get_field_index("text"))
            ]
            yield batch.append_column(column, pa.array(found, kind))

    return run


def find_secrets(documents: DataFrame, least: float = 0.8, column: str = "spans") -> DataFrame:
    """``documents`` with a new ``column``: kind, start and end of every secret, by start.

    Offsets are code points, the end exclusive. ``least`` is the novelty from which a
    string in a sensitive context counts, as a share of what random text would add. A null
    text is empty and has no spans; an existing column of that name is replaced.
    """
    documents = documents.drop(column)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in documents.dtypes)
    return documents.mapInArrow(_find(least, column), f"{schema}, `{column}` {SPANS}")


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; overlapping ones become one."""
    column = "spans"
    while column in documents.columns:
        column += "_"
    found = find_secrets(documents, column=column)
    cut = F.expr(
        f"aggregate({column}, struct(cast('' as string) as done, 0 as at), (a, s) -> if(s.start < a.at, "
        "struct(a.done as done, greatest(a.at, s.end) as at), "
        f"struct(concat(a.done, substring(text, a.at + 1, s.start - a.at), '{mask}') as done, s.end as at)), "
        "a -> concat(a.done, substring(text, a.at + 1)))"
    )
    return found.withColumn("text", F.when(F.size(column) > 0, cut).otherwise(F.col("text"))).select(documents.columns)


def secret_report(spark, source_dir: str) -> DataFrame:
    """Secrets of each document: counts of the known formats, a digest of their places, and all places."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    places = lambda spans: f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(F.expr(places("filter(spans, s -> s.kind != 'novel')")), 256).alias("base_sha256"),
        F.expr(places("spans")).alias("spans"),
    )
