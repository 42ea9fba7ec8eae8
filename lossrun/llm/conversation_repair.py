"""Repair the turn structure of conversations at the least cost.

A sound conversation has an optional system turn, then pairs of user and assistant turns.
Repair is a deduction: an item says that the turns from some place on can be made sound if
the turn before them has a given role. Editing one more turn deduces the item one place
earlier. Items wait on an agenda and are taken by rising cost, and by the letters of their
edits where costs tie (Knuth's lightest derivations), so the first derivation of an item is
its best one, and the search ends with the item for the whole conversation.

Long conversations are cut into blocks. Each block is solved for every pair of roles
before and after it, and a conversation is then the same deduction over its blocks.
"""

from __future__ import annotations

import hashlib
import heapq
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm.runs import groups, record_batches
from lossrun.llm.scratch import Scratch

ROLES = {"s": "system", "u": "user", "a": "assistant"}
FOLLOWS = {("-", "s"), ("-", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
"""Roles that may follow each other; ``-`` is the beginning."""

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
"""Costs of the edits, and of leaving a truncated turn in place."""

BLOCK_BITS = 10
WHITESPACE = " \t\n\x0b\x0c\r"

Value = tuple[int, int, str]
Segment = dict[tuple[str, str], Value]
"""How a stretch of turns gets from the role before it to its last role: cost, number of turns, letters of the edits."""


@lru_cache(maxsize=None)
def turn_edits(role: str, fault: str) -> Segment:
    """The ways to deal with one turn, given the initial of its role and of its fault (``.`` for none)."""
    ways = {(last, last): (DELETE, 1, "D") for last in "-sua"}
    if fault in ".t":
        extra = TRUNCATED if fault == "t" else 0
        ways |= {(last, new): (REROLE + extra, 1, "R") for last, new in FOLLOWS if new != "s"}
        ways |= {(last, new): (KEEP + extra, 1, "K") for last, new in FOLLOWS if new == role}
    return ways


def lightest(segments: list[Segment], ends: str, goal: str = "") -> dict[str, Value]:
    """The best value of the item at the first place, for each role before it, or until ``goal`` is known.

    ``ends`` are the roles with which the last segment may end. Values are compared by cost,
    turns dealt with, and letters. The number of turns is the same for all derivations of an
    item; it makes each deduction dearer than its premise even where the edit is free.
    """
    agenda: list[tuple[Value, int, str]] = [((0, 0, ""), len(segments), last) for last in ends]
    known: dict[tuple[int, str], Value] = {}
    while agenda and (0, goal) not in known:
        value, place, last = heapq.heappop(agenda)
        if (place, last) in known:
            continue
        known[place, last] = value
        cost, turns, letters = value
        deduced = [(place, before, (INSERT, 0, "I")) for before, new in FOLLOWS if new == last and new != "s"]
        if place:
            deduced += [(place - 1, before, edit) for (before, after), edit in segments[place - 1].items() if after == last]
        for at, before, (more, n, edit) in deduced:
            if (at, before) not in known:
                heapq.heappush(agenda, ((cost + more, turns + n, edit + letters), at, before))
    return {last: value for (place, last), value in known.items() if not place}


@lru_cache(maxsize=1 << 14)
def solved_block(codes: str) -> list[tuple[str, str, int, str]]:
    """``before, after, cost, edits`` of a block, given two letters for each turn: its role and its fault."""
    turns = [turn_edits(codes[i], codes[i + 1]) for i in range(0, len(codes), 2)]
    return [(before, after, cost, edits) for after in "-sua" for before, (cost, _, edits) in lightest(turns, after).items()]


_WAYS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))
_EDITS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("at", pa.int64()), ("edit", pa.string()), ("new", pa.string())])


def _solve(batches):
    for batch in batches:
        ways = [[dict(zip(("before", "after", "cost", "edits"), way)) for way in solved_block(codes)] for codes in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, _WAYS)], ["conv_id", "at", "codes", "ways"])


def _choose(batches):
    """One row for each edit of the best repair; inserted turns have an ``at`` of their own below 0."""

    def edits():
        for conv_id, blocks in groups(batches, "conv_id"):
            blocks = list(blocks)
            segments = [{(w["before"], w["after"]): (w["cost"], len(b["codes"]) // 2, w["edits"]) for w in b["ways"]} for b in blocks]
            letters = lightest(segments, "-a", "-")["-"][2]
            turns = ((b["at"] + i, b["codes"][2 * i]) for b in blocks for i in range(len(b["codes"]) // 2))
            last = "-"
            for place, edit in enumerate(letters):
                at, role = (-1 - place, None) if edit == "I" else next(turns)
                new = None if edit == "D" else role if edit == "K" else "a" if last == "u" else "u"
                last = new or last
                yield conv_id, place, at, edit, new

    return record_batches(edits(), _EDITS)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with what the cheapest repair of its conversation does to it, and the turns it inserts.

    Columns: ``conv_id``, ``place`` (order in the conversation), ``edit`` (``K`` kept, ``R``
    given another role, ``D`` deleted, ``I`` inserted with an empty text), ``role`` and
    ``text`` after the repair, ``turn`` and ``old_role`` as they were (null if inserted),
    ``fault`` and ``cost``. The repaired conversation is all that was not deleted.

    A turn's fault is the first that holds: ``blank``; ``duplicate``, if the role and text
    came earlier; ``truncated``, if the last character that isn't white space doesn't end a
    sentence. Blank and duplicate turns are always deleted. Of equally cheap repairs, the
    one whose letters come first is taken. Turns go by ``turn``, nulls first, then role and
    text. A null text is blank, a null role is no role; ``conv_id`` must not be null. Other
    columns are ignored. One task chooses among the solved blocks of a conversation, which
    takes it 16 bytes of memory a turn.
    """
    scratch = Scratch(conversations.sparkSession)
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role")]
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    end = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    turns = scratch.write(
        turns.repartitionByRange(*order, F.left("text", F.lit(64))).sortWithinPartitions(*order, "text")
        .select("*", F.monotonically_increasing_id().alias("at"), end.alias("end"), F.md5(F.concat_ws("\n", "role", "text")).alias("same"))
    )
    repeated = scratch.write(turns.where("end <> ''").groupBy("conv_id", "same").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    fault = F.when(F.col("end") == "", "blank").when(F.col("at") > F.col("first"), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    marked = scratch.write(turns.select("conv_id", "same", "at", "role", "end").join(repeated.drop("n"), ["conv_id", "same"], "left").select(
        "conv_id", "at", fault.alias("fault"),
        F.concat(F.when(F.left("role", F.lit(1)).isin(*ROLES), F.left("role", F.lit(1))).otherwise("-"), F.coalesce(F.left(fault, F.lit(1)), F.lit("."))).alias("code"),
    ))
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "code"))), lambda x: x["code"]), "")
    blocks = marked.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block")).agg(F.min("at").alias("at"), codes.alias("codes"))
    ways = "array<struct<before: string, after: string, cost: long, edits: string>>"
    solved = blocks.select("conv_id", "at", "codes").mapInArrow(_solve, f"conv_id long, at long, codes string, ways {ways}")
    edits = solved.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(_choose, "conv_id long, place long, at long, edit string, new string")
    old = turns.select("at", "turn", F.col("role").alias("old_role"), "text").join(marked.select("at", "fault"), "at")
    named = F.when(F.col("edit") == "K", F.col("old_role"))
    for initial in "ua":
        named = named.when(F.col("new") == initial, ROLES[initial])
    cost = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
    return edits.join(old, "at", "left").select(
        "conv_id", "place", "edit", F.coalesce(named, "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "turn", "old_role", "fault",
        (F.element_at(F.create_map(*(F.lit(x) for pair in cost.items() for x in pair)), F.col("edit"))
         + F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), TRUNCATED).otherwise(0)).cast("long").alias("cost"),
    )


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_SUMMARY = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _summarize(batches):
    def rows():
        for conv_id, turns in groups(batches, "conv_id"):
            count, audit, digest = dict.fromkeys(COUNTS, 0), [], hashlib.sha256()
            low = high = before = None
            distinct, separator = 0, b""
            for t in turns:
                audit.append(t["edit"])
                count["cost"] += t["cost"]
                if t["edit"] != "D":
                    digest.update(separator + f"{t['role']}:{t['text']}".encode())
                    separator = b"\n"
                if t["edit"] == "I":
                    continue
                if t["fault"]:
                    count[t["fault"]] += 1
                if t["turn"] is not None and t["turn"] != high:
                    low, high, distinct = t["turn"] if low is None else low, t["turn"], distinct + 1
                role = t["old_role"][:1]
                count["illegal"] += before is not None and before + role not in ("su", "ua", "au")
                before = role
            count["gaps"] = high - low + 1 - distinct if distinct else 0
            yield conv_id, *count.values(), "".join(audit), digest.hexdigest()

    return record_batches(rows(), _SUMMARY)


def repair_summary(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired_turns``: what was wrong, what the repair cost, and a hash of its result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow
    each other, both before the repair; ``audit`` has the letter of every edit. The hash is of
    ``role:text`` lines; texts pass through it one by one, so none is held.
    """
    kinds = ", ".join(f"{name} long" for name in COUNTS)
    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return rows.mapInArrow(_summarize, f"conv_id long, {kinds}, audit string, repaired_sha256 string")
