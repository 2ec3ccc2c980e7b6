"""Judge web addresses by rules and by the words in them.

Host names often run words together.  Their parts are cut into words by the
most probable division (Viterbi) under word frequencies counted over the text
of all pages, and a multinomial naive Bayes model scores the words of host and
path.  It is trained on the labelled names below.

Rules come first: a rule ``host/path`` fits its host and all subdomains when
the address's path starts with the rule's path, and the longest fitting rule
decides.  A null address or one without ``://`` has an empty host and path and
is allowed.  Extra columns are kept.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermalert.llm.tables import corpus_table

# Verdict by rule.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Invented host names and paths in words, by what an editor would decide.
LABELLED = {
    "block": """
adult video|adult x|adult cams|adult chat|porn tube|sex cams|sex dating|xxx movies|hot girls live|escort girls|
casino win|casino bonus|online casino|free spins|free bets|sports bets|bet now|poker bonus|slots jackpot|lottery win|
cheap pills|buy viagra|cheap meds|pills online|pharma discount|weight loss pills|fast loan|payday loan|easy cash|
spam farm|link farm|click farm|seo links|buy links|buy followers|get rich|win prize|free gift card|
ads track|ad click|ads server|pop ads|track pixel|banner ads|crack download|keygen download|warez torrent|free hacks
""",
    "allow": """
daily news|world news|city news|news today|weather report|science journal|nature blog|travel blog|food blog|
cooking recipes|garden club|city library|public library|high school|state university|math course|history museum|
health service|city hospital|health advice|open source|software docs|code wiki|software guide|evening course|
music review|film review|book club|book review|football club|sports news|local market|family farm|farm shop|
science lecture|word dictionary|running club|community forum|photo album|art gallery|about us|contact page|help page
""",
}
LONGEST_WORD = 24


def _names(host: str, path: str) -> list[str]:
    """The runs of letters in an address, without the top-level domain."""
    return re.findall("[a-z]+", host.rpartition(".")[0]) + re.findall("[a-z]+", path.lower())


@dataclass(frozen=True)
class UrlModel:
    log_share: dict[str, float]
    unknown: float
    log_odds: dict[str, float]
    prior: float

    def split(self, name: str) -> list[str]:
        """The most probable division of a name into words; unknown stretches cost more by each letter."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            choices = []
            for start in range(max(0, end - LONGEST_WORD), end):
                known = self.log_share.get(name[start:end])
                value = self.unknown * (1 + end - start) if known is None else known
                choices.append((best[start][0] + value, start))
            best.append(max(choices))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]

    def score(self, host: str, path: str) -> float:
        """Log odds that the address is to be blocked."""
        return self.prior + sum(self.log_odds.get(w, 0.0) for name in _names(host, path) for w in self.split(name))


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of an address."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    rule_of = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, _, start = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{start}")
        rule_of = F.when(fits, F.lit(rule)).otherwise(rule_of)
    return rule_of


@F.pandas_udf(T.ArrayType(T.StringType()))
def _names_of(hosts: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([_names(h, p) for h, p in zip(hosts, paths, strict=True)], dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _parts_of(names: pd.Series) -> pd.Series:
    """All parts of a name that can be a word."""
    ends = lambda name, i: range(i + 1, min(len(name), i + LONGEST_WORD) + 1)
    return pd.Series([list({n[i:j] for i in range(len(n)) for j in ends(n, i)}) for n in names], dtype=object)


def possible_words(pages: DataFrame) -> DataFrame:
    """Every ``word`` that a division of the names in the addresses of ``pages`` can hold."""
    names = pages.select(F.explode(_names_of(*address_parts(F.coalesce("url", F.lit(""))))).alias("name")).distinct()
    return names.select(F.explode(_parts_of("name")).alias("word")).distinct()


def fit(pages: DataFrame) -> UrlModel:
    """Word frequencies from the whole text of all ``pages``, and word scores from the labelled names.

    Only words that can occur in the addresses of ``pages`` are listed, each with its full count.
    """
    names = {label: [n.split() for n in re.split(r"[|\n]+", text) if n.strip()] for label, text in LABELLED.items()}
    plain = F.lower(F.regexp_replace(F.coalesce("html", F.lit("")), "<[^>]*>", " "))
    words = pages.select(F.explode(F.regexp_extract_all(plain, F.lit("[a-z]+"), F.lit(0))).alias("word"))
    counted = words.where(F.length("word") <= LONGEST_WORD).groupBy("word").count()
    total = counted.agg(F.sum("count")).first()[0] or 0
    counts = Counter({r.word: r["count"] for r in counted.join(possible_words(pages), "word", "left_semi").collect()})
    # Labelled words count as fairly frequent ones.
    usual = max(1.0, total / 1000)
    labelled = {w for own in names.values() for n in own for w in n}
    for word in labelled:
        counts[word] += usual
    everything = total + usual * len(labelled)
    seen = {label: Counter(w for n in own for w in n) for label, own in names.items()}
    known = set(seen["block"]) | set(seen["allow"])
    share = lambda label, w: (seen[label][w] + 0.5) / (sum(seen[label].values()) + 0.5 * len(known))
    return UrlModel(
        {w: math.log(n / everything) for w, n in counts.items()},
        math.log(0.5 / (everything + 1)),
        {w: math.log(share("block", w) / share("allow", w)) for w in known},
        math.log(0.3),
    )


def with_verdict(pages: DataFrame, model: UrlModel, rules: dict[str, str] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``url_score`` and ``verdict``."""
    rules = RULES if rules is None else rules

    @F.pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([model.score(h, p) for h, p in zip(hosts, paths, strict=True)], dtype=float)

    host, path = address_parts(F.col("url"))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
        .withColumn("url_score", score("host", "path"))
        .withColumn("verdict", F.coalesce(by_rule, F.when(F.col("url_score") > 0, "block").otherwise("allow")))
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: host and path of its address, the rule that fits and the verdict."""
    pages = corpus_table(spark, base_dir, "pages")
    return with_verdict(pages.select("page_id", "url"), fit(pages)).select("page_id", "host", "path", "rule", "verdict", "url_score")
