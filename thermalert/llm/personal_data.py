"""Find personal data by expanding anchors.

An Aho-Corasick automaton walks each text once and reports anchors: at-signs,
plus signs, digits, address schemes and cue words such as ``IBAN`` or
``passport``.  A small deterministic parser expands each anchor to the full
value and validates it, so text far from any anchor costs nothing more.

Kinds found by shape alone: ``email``, ``ip``, ``card`` (14 to 19 digits that
pass the Luhn check) and ``phone`` (10 to 15 digits after a plus sign).  Two
further kinds need context: ``login`` (user name and password inside a web
address) and ``account`` (the whole identifier that follows a cue word in any
mix of upper and lower case).

Null and empty texts have no spans.  Positions count code points; ends are
exclusive.  Extra columns of the input are kept.
"""

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from thermalert.llm.tables import corpus_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

# Words that announce an identifier of a person or of an account.
ACCOUNT_CUES = ("iban", "account", "acct", "ssn", "passport", "customer id", "user id", "token", "api key", "api_key")

# An identifier of so many characters needs only one digit.
LONG_IDENTIFIER = 16

SPAN_TYPE = ArrayType(
    StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())
)

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9.]+")
_DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[A-Za-z0-9._~%!$&'*+,;=-]++:[^\s/@]++@")
_AFTER_CUE = re.compile(r"(?: ?(?:no|nr|number)\b\.?)?[ \t]{0,3}(?:[:=#]|(?:is|was)\b)?[ \t]{0,3}[\"']?([A-Za-z0-9]+(?:[-_]+[A-Za-z0-9]+)*)")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("+", ("plus", 1))
    found.add_word("://", ("scheme", 3))
    for cue in ACCOUNT_CUES:
        found.add_word(cue, ("cue", len(cue)))
    found.make_automaton()
    return found


def _lowered(text: str) -> str:
    """``text`` in lower case, with every character at its old position."""
    lower = text.lower()
    return lower if len(lower) == len(text) else text.translate(_LOWER)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def is_iban(value: str) -> bool:
    """Whether the letters and digits of ``value`` form an account number with a valid checksum."""
    v = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in v[4:] + v[:4])) % 97 == 1


def _addresses(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """Dotted groups of four numbers in a run of digits and dots, from the left."""
    out, group, at = [], [], start
    for part in text[start:end].split("."):
        if part:
            group.append((at, at + len(part), part))
        else:
            group = []
        if len(group) == 4:
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for _, _, p in group):
                out.append(("ip", group[0][0], group[3][1]))
            group = []
        at += len(part) + 1
    return out


def _account(text: str, at: int) -> tuple[str, int, int] | None:
    """The identifier right after a cue word: an IBAN, one word with at least four digits, or a long one with any."""
    if not (m := _AFTER_CUE.match(text, at)):
        return None
    start = m.start(1)
    if (iban := _IBAN.match(text, start)) and is_iban(iban[0]):
        return ("account", start, iban.end())
    n_digits = sum(c.isdigit() for c in m[1])
    if (len(m[1]) >= 6 and n_digits >= 4) or (len(m[1]) >= LONG_IDENTIFIER and n_digits):
        return ("account", start, m.end(1))
    return None


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of personal data in ``text``, ordered by start, then kind."""
    if not text:
        return []
    spans = []
    email_end = dotted_end = chain_end = 0
    for last, (anchor, length) in _anchors().iter(_lowered(text)):
        if anchor == "digit":
            if last >= dotted_end and (m := _DOTTED.match(text, last)):
                dotted_end = m.end()
                if dotted_end - last >= 7:
                    spans += _addresses(text, last, dotted_end)
            if last >= chain_end:
                m = _DIGIT_CHAIN.match(text, last)
                chain_end = m.end() if m else last + 1
                if m and chain_end - last >= 14:
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and passes_luhn(digits):
                        spans.append(("card", last, chain_end))
        elif anchor == "at":
            start = last
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                email_end = m.end()
                spans.append(("email", start, email_end))
        elif anchor == "plus":
            if (m := _PHONE.match(text, last)) and 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                spans.append(("phone", last, m.end()))
        elif anchor == "scheme":
            if m := _LOGIN.match(text, last + 1):
                spans.append(("login", last + 1, m.end() - 1))
        else:
            before = last - length
            if before < 0 or not text[before].isalnum():
                if found := _account(text, last + 1):
                    spans.append(found)
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.pandas_udf(SPAN_TYPE)
def personal_data_spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t)] for t in texts], dtype=object)


def with_personal_data(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``df`` with a column of spans ``(kind, start, end)`` found in its text column."""
    return df.withColumn(spans, personal_data_spans(F.col(text)))


def _joined(spans):
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: counts by kind, a digest of the spans found by shape, and all spans as text."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_personal_data(docs).select(
        "doc_id",
        *[count(k) for k in BASE_KINDS],
        F.sha2(_joined(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
        F.size(spans).cast("long").alias("n_all"),
    )
