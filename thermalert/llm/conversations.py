"""Turn trees of replies into conversations for training chat models.

Every message names the one it replies to.  A path from a tree's first message
to a reply that nobody answered is one conversation.  The paths are found by
joining the table of replies with itself: each turn doubles how far up a
message sees, so a thousand messages deep takes ten turns, and no more rows
arise than the paths have messages.  Of each tree's branches the best ones are chosen by
score and written out with a chat template.

Texts may hold the control strings of chat templates.  These get a backslash
after their first character, and backslashes are doubled, so a text never ends
its turn and can be read back exactly.
"""

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermalert.session import checkpointed

START, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What common chat templates use; none of it stays as it is in a text.
CONTROL_STRINGS = [START, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
ANY_CONTROL = "|".join(re.escape(c) for c in CONTROL_STRINGS)
TRAINED_ROLE = "assistant"
# Longer conversations are written as several parts, so that no task holds more turns at once.
PART_TURNS = 1_000


def escaped(text: Column) -> Column:
    """A text without control strings, which ``unescaped`` turns back; null counts as empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, f"(?={ANY_CONTROL})(.)", r"$1\\")


def unescaped(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def branches(messages: DataFrame) -> DataFrame:
    """All messages on the way to each unanswered one: ``tree_id``, ``leaf_id``, ``message_id``, and ``above``, the steps up from the leaf.

    ``messages`` has ``tree_id``, ``message_id`` and ``parent_id``, each message once.  A reply to a
    message that is not there starts a tree of its own.  Replies in a
    circle, and those below it, have no first message and are left out.
    """
    replies = checkpointed(messages.select("tree_id", "message_id", "parent_id"))
    parents = replies.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = replies.join(parents, ["tree_id", "message_id"], "left_anti")
    reached = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("above"))
    known = replies.select("tree_id", F.col("message_id").alias("up"))
    ups = checkpointed(replies.select("tree_id", "message_id", F.col("parent_id").alias("up")).join(known, ["tree_id", "up"]))
    step, n_messages = 1, replies.count()
    while not ups.isEmpty() and step <= n_messages:
        above = reached.join(ups, ["tree_id", "message_id"])
        above = above.select("tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("above") + step).alias("above"))
        reached = checkpointed(reached.unionByName(above))
        further = ups.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("top"))
        ups = checkpointed(ups.join(further, ["tree_id", "up"]).select("tree_id", "message_id", F.col("top").alias("up")))
        step *= 2
    endless = ups.select("tree_id", F.col("message_id").alias("leaf_id"))
    return reached.join(endless, ["tree_id", "leaf_id"], "left_anti")


def best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages of the ``per_tree`` best branches of each tree, with their ``turn`` from 0 and the branch's ``rank`` from 1.

    A branch scores the mean of its messages' scores; null ones don't count, and
    branches without any come last.  Of equal ones the longer comes first, then the
    smaller leaf.
    """
    scores = messages.select("tree_id", "message_id", "score")
    paths = branches(messages)
    lengths = (
        paths.join(scores, ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf_id")
        .agg(F.avg("score").alias("branch_score"), F.max("above").alias("last_turn"))
    )
    order = Window.partitionBy("tree_id").orderBy(F.desc_nulls_last("branch_score"), F.desc("last_turn"), "leaf_id")
    chosen = lengths.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_tree)
    turn = (F.col("last_turn") - F.col("above")).alias("turn")
    return paths.join(chosen, ["tree_id", "leaf_id"]).select("tree_id", "leaf_id", "message_id", "rank", turn)


def format_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best branches of each reply tree as conversations with marked turns.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``score``,
    ``role`` and ``text``; more columns are ignored.  Null roles and texts count as
    empty.  Messages without ``message_id`` are left out, and of several with
    one id in a tree the smallest by parent, score, role and text counts.

    Each conversation (``tree_id``, ``leaf_id``, ``rank``) has its ``text`` and
    the spans of it that a model learns to write: ``learned``, with ``start`` and
    ``length`` in characters.  Conversations beyond 1,000 turns go on in
    further rows, numbered by ``part``.
    """
    fields = F.struct("parent_id", F.col("score").cast("double").alias("score"), "role", "text")
    unique = messages.where("message_id is not null").groupBy("tree_id", "message_id").agg(F.min(fields).alias("m"))
    unique = checkpointed(unique.select("tree_id", "message_id", "m.*"))
    text = escaped(F.col("text"))
    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit(TEXT))
    turns = (
        unique.join(best_branches(unique, per_tree), ["tree_id", "message_id"])
        .withColumns({"part": F.floor(F.col("turn") / PART_TURNS), "head": head, "own": text})
        .withColumn("written", F.concat("head", "own", F.lit(END + "\n")))
    )
    conversation = ["tree_id", "leaf_id", "rank", "part"]
    before = F.sum(F.length("written")).over(Window.partitionBy(*conversation).orderBy("turn")) - F.length("written")
    learned = F.when(
        F.col("role") == TRAINED_ROLE,
        F.struct((before + F.length("head")).alias("start"), F.length("own").cast("long").alias("length")),
    )
    in_order = F.array_sort(F.collect_list(F.struct("turn", "written", "learned")))
    parts = turns.withColumn("learned", learned).groupBy(*conversation).agg(in_order.alias("turns"))
    spans = F.filter(F.transform("turns", lambda t: t.learned), lambda span: span.isNotNull())
    return parts.select(*conversation, F.array_join(F.transform("turns", lambda t: t.written), "").alias("text"), spans.alias("learned"))


def as_replies(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees without branches.

    Each row replies to the one before it.  Rows without a turn number come
    last; those with the same number follow one another by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    place = F.row_number().over(order)
    numbered = turns.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text")
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return numbered.withColumns({"parent_id": parent, "score": F.lit(None).cast("double")})


TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}\n", re.DOTALL)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    end = 0
    for turn in TURN.finditer(text):
        if turn.start() != end:
            break
        end = turn.end()
        yield unescaped(turn[1]), unescaped(turn[2])
    if end != len(text):
        raise ValueError(f"no turn starts at character {end}")


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digests(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digests of the conversations whose parts follow one another."""
    key, sums = None, []
    for rows in parts:
        done = []
        for row in rows.itertuples(index=False):
            if (row.tree_id, row.leaf_id) != key:
                done += [sums] if sums else []
                key, sums = (row.tree_id, row.leaf_id), [row.tree_id, 0, sha256(), 0, sha256(), 0]
            for role, text in read_turns(row.text):
                sums[1] += 1
                sums[2].update(f"{role}\n{text}\n".encode())
            for span in row.learned:
                text = unescaped(row.text[span["start"] : span["start"] + span["length"]])
                sums[3] += len(text)
                sums[4].update(text.encode())
            sums[5] += len(row.text)
        yield _digest_rows(done)
    yield _digest_rows([sums] if sums else [])


def _digest_rows(done: list[list]) -> pd.DataFrame:
    names = [column.split()[0] for column in DIGESTS.split(", ")]
    return pd.DataFrame([[x.hexdigest() if hasattr(x, "hexdigest") else x for x in sums] for sums in done], columns=names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return for each what was read: its turns and what a model learns from it.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    break; ``loss_sha256`` and ``loss_chars`` the learned texts joined together.
    """
    formatted = format_conversations(as_replies(turns))
    return (
        formatted.repartition("tree_id", "leaf_id")
        .sortWithinPartitions("tree_id", "leaf_id", "part")
        .select("tree_id", "leaf_id", "text", "learned")
        .mapInPandas(_digests, DIGESTS)
    )
