import random
import re
import string

from lossrun.llm import secrets as S

KEY_LETTERS = string.ascii_letters + string.digits + "+/"


def made_up_key(length, seed=1):
    """Random letters for the test; no real credential."""
    return "".join(random.Random(seed).choices(KEY_LETTERS, k=length))


def base_spans(text):
    """Brute force: try every start of the three known formats."""
    out = []
    patterns = (
        (0, r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        (1, r"(AKIA[A-Z0-9]+)"), (2, r"([0-9a-f]+)"),
    )
    for kind, pattern in patterns:
        at, rule = 0, re.compile(pattern)
        while at < len(text):
            m = rule.match(text, at)
            if m and len(m[1]) >= (8, 16, 32)[kind]:
                out.append((m.start(), kind, m.end()))
            at = m.end() if m else at + 1
    return sorted(out)


def test_known_formats_match_brute_force():
    rng = random.Random(4)
    parts = ["password", "Secret", "api_key", "apikey", '"', "'", ": ", "=", " ", "AKIA", "ABCD1234EFGH5678", "a1b2c3d4e5f6a7b8", "é", "\n", "x.y-z", "token", "K", "ſ"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert [s for s in S.find_spans(text) if s[1] < 3] == base_spans(text), text


def test_whole_keys_are_masked_and_prose_stays(spark):
    body = "\n".join(made_up_key(64, i) for i in range(24)) + "\n" + made_up_key(17, 99) + "="
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"
    long, short = made_up_key(1600), "q7Rk2xLw9TzB"
    prose = "The secret of good soup is time. Token rings were networks; the key date is 2024-01-01T00-00, see configuration_settings_default_value1."
    rows = [(1, f"Keep this:\n{pem}\nThanks."), (2, f"the private key is {long} now"), (3, f"auth with {short} today"), (4, prose), (5, None)]
    documents = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in S.mask_secrets(documents).collect()}
    assert [got[i].text for i in range(1, 6)] == ["Keep this:\n[secret]\nThanks.", "the private key is [secret] now", "auth with [secret] today", prose, None]
    assert {r.spans for r in got.values()} == {"mine"}
