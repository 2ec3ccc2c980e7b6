import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from thermalert.llm.personal_data import BASE_KINDS, document_personal_data, find_spans, passes_luhn, with_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and passes_luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            out.append((kind, m.start(), m.end()))
    return sorted(out, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def base(text):
    return [s for s in find_spans(text) if s[0] in BASE_KINDS]


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a@.1+-( 0é49%\n", max_size=60))
def test_matches_plain_patterns(text):
    assert base(text) == plain_spans(text)


def test_known_values():
    # Invented personal data.
    text = "a@b a.b@c.org, 10.0.0.300 10.0.0.3.4.5.6.7 card 4539 1488 0343 6467 call +1 (234) 555-0199."
    assert base(text) == plain_spans(text)
    assert [s[0] for s in base(text)] == ["email", "ip", "ip", "card", "phone"]


def test_context_kinds():
    # Invented account data.
    text = "IBAN: GB82 WEST 1234 5698 7654 32 and https://joe:secret@example.org/ passport no. X1234567, tokens of joy"
    found = {(k, text[s:e]) for k, s, e in find_spans(text) if k not in BASE_KINDS}
    assert found == {("account", "GB82 WEST 1234 5698 7654 32"), ("login", "joe:secret"), ("account", "X1234567")}


def test_whole_identifiers_after_any_spelling():
    # Invented account data.
    token = "0123456789abcdef" * 8
    for cue in ("User ID", "Customer ID", "API key", "tOkEn", "İ Api Key"):
        text = f"{cue}: {token}, more"
        assert [(k, text[s:e]) for k, s, e in find_spans(text)] == [("account", token)]


def test_keys_with_underscores_and_few_digits():
    # Invented keys and accounts.
    keys = {"API key: ": "sk_test_4aB39HxLyj", "token: ": "ghx_16C7e42F292c69", "Account number is ": "12345678", "token=": "abcdefghij_klmnopq7"}
    for cue, key in keys.items():
        text = f"The {cue}{key}. And more"
        assert [(k, text[s:e]) for k, s, e in find_spans(text)] == [("account", key)]
    long_login = f"https://{'u' * 500}:{'p' * 500}@example.org"
    assert ("login", 8, 1009) in find_spans(long_login)
    assert find_spans("token of thanks, account is closed, the api key was lost") == []


def test_counts_and_digest_of_documents(spark, sf001):
    found = {r.doc_id: r for r in document_personal_data(spark, sf001).collect()}
    for row in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        own, got = plain_spans(row.text or ""), found.pop(row.doc_id)
        assert [got[f"n_{kind}"] for kind in BASE_KINDS] == [sum(s[0] == kind for s in own) for kind in BASE_KINDS]
        assert got.base_sha256 == sha256(",".join(f"{k}:{s}:{e}" for k, s, e in own).encode()).hexdigest()
        assert got.n_all == len(find_spans(row.text)) >= len(own)
    assert not found


def test_long_runs_are_linear():
    assert base("1" * 300_000 + "a" * 300_000 + "@ " + "1." * 100_000) == plain_spans("1." * 3) + [
        ("ip", 600_002 + 8 * i, 600_002 + 8 * i + 7) for i in range(25_000)
    ]


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (2, "é joe@example.org", None), (2, "é joe@example.org", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    got = [[tuple(s) for s in r.spans] for r in with_personal_data(df).orderBy("doc_id", "text").collect()]
    assert got == [[], [], [("email", 2, 17)], [("email", 2, 17)]]
    assert with_personal_data(df.limit(0)).count() == 0

