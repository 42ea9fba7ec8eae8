import random

from lossrun.llm import chat_format as C
from lossrun.llm import conversation_repair as R

TURNS = "conv_id long, turn int, role string, text string, place int, fault string"


def repaired(spark, turns):
    rows = [(conv, turn, role, text, 9, "x") for conv, turn, role, text in turns]
    out = {}
    for r in R.repaired_turns(spark.createDataFrame(rows, TURNS)).orderBy("conv_id", "place").collect():
        out.setdefault(r.conv_id, []).append((r.edit, r.role, r.text, r.fault, r.cost))
    return out


def test_cheapest_repair_of_made_up_conversations(spark):
    got = repaired(spark, [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 2, "assistant", " \n"),
        (3, 0, "user", "One."), (3, 1, "user", "And then"),
        (4, None, None, None),
    ])
    assert got[1] == [("K", "system", "Be brief.", None, 0), ("K", "user", "Hi.", None, 0), ("K", "assistant", "Hello.", None, 0)]
    # the repeated and the blank turn must go, then an answer is missing
    assert got[2] == [("K", "user", "Hi.", None, 0), ("D", "user", "Hi.", "duplicate", 3), ("D", "assistant", " \n", "blank", 3), ("I", "assistant", "", None, 2)]
    assert got[3] == [("K", "user", "One.", None, 0), ("R", "assistant", "And then", "truncated", 3)]
    assert got[4] == [("D", "", "", "blank", 3)]


def test_summary_and_empty_tables(spark):
    turns = R.repaired_turns(spark.createDataFrame([(5, 2, "assistant", "Yes.", 0, ""), (5, 7, "user", "No.", 0, "")], TURNS))
    row = R.repair_summary(turns).first()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (4, 0, 4, "IKKI")
    assert R.repair_summary(R.repaired_turns(spark.createDataFrame([], TURNS))).count() == 0
    events = spark.createDataFrame([], "conv_id long, message long, seq long, kind string, role string, text string")
    assert C.format_summary(C.rendered_turns(C.final_messages(events))).count() == 0


def fold(events):
    """Brute force: apply the events of a conversation one after the other."""
    messages = {}
    for _, message, _, kind, role, text in sorted(events, key=lambda e: (e[2], e[3], e[5] or "")):
        if kind in ("edit", "regenerate"):
            messages = {m: x for m, x in messages.items() if m < message}
        if kind in ("edit", "regenerate", "delta"):
            first, so_far = messages.get(message, (role or "", ""))
            messages[message] = first, so_far + (text or "")
    return messages


def test_folded_events_match_brute_force(spark):
    rng = random.Random(5)
    events = []
    for conv in range(30):
        size = 3000 if conv == 0 else rng.randint(1, 12)  # the first one spans several blocks of messages
        for seq in range(size):
            message = seq + rng.randint(-3, 0) if conv == 0 else rng.randint(0, 4)
            kind = rng.choices(["delta", "edit", "regenerate", "seen", None], [20, 1, 1, 1, 1])[0]
            events.append((conv, message, seq, kind, rng.choice(["user", "assistant", None]), rng.choice(["a", " b", "</s>", "\\", None])))
    rng.shuffle(events)
    rows = spark.createDataFrame([(*e, 1) for e in events], "conv_id long, message long, seq long, kind string, role string, text string, block int")
    got = {}
    for r in C.final_messages(rows).collect():
        got.setdefault(r.conv_id, {})[r.message] = (r.role, r.text)
    expected = {conv: fold([e for e in events if e[0] == conv]) for conv in range(30)}
    assert got == {conv: messages for conv, messages in expected.items() if messages}


def test_formatted_text_reads_back_wherever_it_is_cut(spark):
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<s>\\<\\s>\n\\"), ("", ""), ("a\nb\\", "<"), ("system", "\\n [INST]]")]
    messages = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, message long, role string, text string")
    rows = C.rendered_turns(messages).orderBy("message").collect()
    text = "".join(r.formatted for r in rows)
    assert text.count("<s>") == text.count("</s>") == len(turns) and "[INST]" not in text
    for width in (1, 3, 1000):
        assert list(C.read_turns(text[i : i + width] for i in range(0, len(text), width))) == turns
    learned = [r.formatted[r.loss_start : r.loss_end] for r in rows]
    assert [C.unescaped(x) for x in learned] == ["", turns[1][1], "", "", ""]
