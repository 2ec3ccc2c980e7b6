"""Find passages of benchmark items in documents and take them out.

Every benchmark item is cut into windows of ten consecutive words; a shorter
item is one window.  A document word is hit when it lies inside an occurrence
of any window.

Scanning every window of every document is wasteful, so documents are probed
with fewer, shorter runs first: a window of 10 words always holds a run of 6
words that starts at a multiple of 5.  Only those runs are looked up in the
hash set of the benchmark's runs; around the few that are found, the whole
windows are compared word by word.  Nothing is approximate.

The benchmark's hash set is broadcast while it is known to be small and joined
by a shuffle otherwise.  Everything runs as built-in expressions.

Null and empty texts have no words and no hits.  Repeated documents each get
their own row; rows that share a ``doc_id`` share their hits.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalert.llm.tables import corpus_table

WINDOW = 10
# A benchmark of up to this many words (about 100 MB as a hash set) is broadcast.
BROADCAST_WORDS = 500_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
# The same classes before lower-casing.
_RAW_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_RAW_LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _lowered(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text: runs of digits, letters and anything beyond ASCII, A-Z lower-cased."""
    return F.array_remove(F.split(_lowered(F.coalesce(text, F.lit(""))), _BREAK + "+"), "")


def _runs(tokens: Column, length: int, step: int, reach: int) -> Column:
    """Runs of ``length`` words at every ``step``-th position: hash, the words up to ``reach`` around it, their position."""
    last = F.size(tokens) - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(
        starts,
        lambda i: F.struct(
            F.xxhash64(F.slice(tokens, i + 1, length)).alias("run"),
            F.greatest(i - reach, F.lit(0)).alias("first"),
            F.slice(tokens, F.greatest(i - reach, F.lit(0)) + 1, length + reach + F.least(i, F.lit(reach))).alias("near"),
        ),
    )


def _windows(tokens: Column, length: int) -> Column:
    """All windows of ``length`` words as text, by position."""
    last = F.size(tokens) - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.concat_ws(" ", F.slice(tokens, i + 1, length)))


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Occurrences of benchmark windows: ``doc_id``, ``start`` and ``end`` in words, and the items that hold the window."""
    items = benchmark.select("item_id", words(F.col("text")).alias("tokens")).where(F.size("tokens") > 0)
    items = items.withColumn("length", F.least(F.size("tokens"), F.lit(window)))
    seen = items.agg(F.sum(F.size("tokens")).alias("total"), F.collect_set("length").alias("lengths")).first()
    small = F.broadcast if (seen.total or 0) <= broadcast_words else lambda df: df
    tokens = docs.select("doc_id", words(F.col("text")).alias("tokens"))
    found = None
    for length in sorted(seen.lengths) or [window]:
        step = max(1, length // 2)
        run = length - step + 1
        own = items.where(F.col("length") == length)
        runs = own.select(F.explode(_runs(F.col("tokens"), run, 1, 0)["run"]).alias("run")).distinct()
        windows = (
            own.select("item_id", F.explode(_windows(F.col("tokens"), length)).alias("words"))
            .groupBy("words")
            .agg(F.collect_set("item_id").alias("items"))
        )
        near = (
            tokens.select("doc_id", F.explode(_runs(F.col("tokens"), run, step, step - 1)).alias("at"))
            .select("doc_id", "at.*")
            .join(small(runs), "run", "left_semi")
        )
        hits = (
            near.select("doc_id", "first", F.posexplode(_windows(F.col("near"), length)).alias("i", "words"))
            .join(small(windows), "words")
            .select("doc_id", (F.col("first") + F.col("i")).alias("start"), F.lit(length).alias("length"), "items")
        )
        found = hits if found is None else found.unionByName(hits)
    return found.select("doc_id", "start", (F.col("start") + F.col("length")).alias("end"), "items")


def _covered(spans: Column) -> Column:
    """How many positions sorted spans cover together."""
    step = lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n"),
    )
    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step, lambda a: a["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document with any hit: its spans in words, the words hit and the items found."""
    return (
        find_passages(docs, benchmark, window)
        .groupBy("doc_id")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.array_sort(F.transform(F.array_distinct(F.flatten(F.collect_set("items"))), lambda i: i.cast("string"))).alias("items"),
        )
        .withColumn("n_hit", _covered(F.col("spans")).cast("long"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, short_items: bool = True) -> DataFrame:
    """The documents without any benchmark window; without ``short_items``, only full windows count.

    An item of a word or two occurs in many documents that never saw the benchmark.
    """
    if not short_items:
        benchmark = benchmark.where(F.size(words(F.col("text"))) >= window)
    return docs.join(find_passages(docs, benchmark, window).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents, with the words that are hit, and what follows each up to the next word, taken out of the text."""
    hits = contamination(docs, benchmark, window).select("doc_id", F.col("spans").alias("_spans"))
    head = F.regexp_extract("text", f"^{_RAW_BREAK}*", 0)
    pieces = F.regexp_extract_all("text", F.lit(f"{_RAW_LETTER}+{_RAW_BREAK}*"), F.lit(0))
    kept = F.filter(pieces, lambda p, i: ~F.exists("_spans", lambda s: (s["start"] <= i) & (i < s["end"])))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.concat(head, F.array_join(kept, "")))
    return docs.join(hits, "doc_id", "left").withColumn("text", text).select(docs.columns)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and which items they come from."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    hits = contamination(docs, corpus_table(spark, base_dir, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (
        docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )
