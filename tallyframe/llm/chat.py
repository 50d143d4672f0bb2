"""Reply trees as training conversations.

Messages point to the message that they answer. Every message without an answer ends a branch:
the path from the root down to it. Self-joins that double their reach find all branches in as
many rounds as the depth has binary digits. The best branches of each tree, by the mean score of
their messages, are formatted as one conversation each.

In the formatted text a turn reads

    <turn:assistant>
    Hello
    </turn>

Where a role or text contains such a mark itself, a backslash before it tells it from a real one;
reading removes that backslash again. The assistant's texts are marked as loss spans.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.session import materialize

BRANCHES = 4
LEARNED_ROLE = "assistant"

_MARK = re.compile(r"(\\*</?turn[:>])")
_ESCAPED = re.compile(r"\\(\\*</?turn[:>])")
_TURN = re.compile(r"<turn:(.*)>\n")
_END = "\n</turn>\n"


def escape(text: str) -> str:
    return _MARK.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the (start, end) places of the texts to learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        # A role is one line: its backslashes and line feeds are written as \\ and \n.
        head = f"<turn:{escape(role.replace('\\', '\\\\').replace('\n', '\\n'))}>\n"
        body = escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, _END]
        at += len(head) + len(body) + len(_END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        head = _TURN.match(formatted, at)
        end = formatted.index(_END, head.end())
        role = re.sub(r"\\([\\n])", lambda m: "\n" if m[1] == "n" else "\\", unescape(head[1]))
        turns.append((role, unescape(formatted[head.end() : end])))
        at = end + len(_END)
    return turns


_FORMATTED = "struct<formatted: string, loss_spans: array<struct<start: int, end: int>>>"
_CONTENTS = "struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long>"


def _formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
    out = [format_turns(list(zip(r, t))) for r, t in zip(roles, texts)]
    spans = [[{"start": a, "end": b} for a, b in s] for _, s in out]
    return pd.DataFrame({"formatted": [f for f, _ in out], "loss_spans": spans})


def branches(replies: DataFrame, keep: int = BRANCHES) -> DataFrame:
    """(tree, branch, score, message, at): the messages on the ``keep`` best branches of each tree.

    ``replies`` has tree, message, parent and score; repeated messages count once. Branches are
    numbered from 1 by falling mean score (NULL: 0), ties by their last message; ``at`` counts from
    0 at the root. A message whose parent is NULL, missing or itself is a root. Messages that
    answer each other in a circle have no root and are left out.
    """
    spark = replies.sparkSession
    known = replies.groupBy("tree", "message").agg(F.min("parent").alias("parent"), F.coalesce(F.max("score"), F.lit(0)).cast("double").alias("total"))
    above = known.select("tree", F.col("message").alias("parent"), F.col("message").alias("up"))
    up = F.when(F.col("up") != F.col("message"), F.col("up")).alias("up")
    reach = known.join(above, ["tree", "parent"], "left").select("tree", "message", up, "total", F.lit(1).cast("long").alias("n"))
    reach = materialize(reach, spark, "reply_links")

    # Round k knows the ancestor 2 ** k above each message that has one, and sums up all messages
    # below it. Messages that have reached their root take no further part.
    rounds, most, rooted = [reach], reach.count(), reach.where("up is null")
    while 2 ** len(rounds) <= 2 * most and not reach.where("up is not null").isEmpty():
        climbing = reach.where("up is not null")
        above = rooted.unionByName(climbing).select("tree", F.col("message").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("n").alias("m"))
        doubled = climbing.join(above, ["tree", "up"]).select(
            "tree", "message", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("n") + F.col("m")).alias("n")
        )
        reach = materialize(doubled, spark, "reply_links")
        rooted = rooted.unionByName(reach.where("up is null"))
        rounds.append(reach)

    answered = rounds[0].select("tree", F.col("up").alias("message")).where("message is not null")
    ends = rooted.join(answered, ["tree", "message"], "left_anti").withColumn("score", F.col("total") / F.col("n"))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "message")
    paths = ends.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= keep)
    paths = paths.select("tree", "branch", "score", "message", (F.col("n") - 1).alias("at"))
    # Longest reach first, so short branches stay one row until their last few rounds.
    for k, reach in reversed(list(enumerate(rounds[:-1]))):
        above = reach.select("tree", "message", "up").where("up is not null")
        steps = F.array(F.struct("message", "at"), F.struct(F.col("up").alias("message"), (F.col("at") - 2**k).alias("at")))
        steps = F.filter(steps, lambda step: step["message"].isNotNull())
        paths = paths.join(above, ["tree", "message"], "left").select("tree", "branch", "score", F.inline(steps))
    return paths


def conversations(replies: DataFrame, messages: DataFrame, keep: int = BRANCHES) -> DataFrame:
    """(tree, branch, score, formatted, loss_spans): the best branches of each tree as texts.

    ``replies`` is as for :func:`branches`; ``messages`` has tree, message, role and text. NULL roles
    and texts are empty. Rows that repeat a message stand side by side, by role and text.
    """
    texts = messages.select("tree", "message", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    turns = F.array_sort(F.collect_list(F.struct("at", "role", "text"))).alias("turns")
    grouped = branches(replies, keep).join(texts, ["tree", "message"]).groupBy("tree", "branch", "score").agg(turns)
    text = F.pandas_udf(_formatted, _FORMATTED)("turns.role", "turns.text")
    return grouped.select("tree", "branch", "score", text.alias("c")).select("tree", "branch", "score", "c.*")


def format_dialogues(turns: DataFrame) -> DataFrame:
    """:func:`conversations` for plain dialogues (conv_id, turn, role, text), one text each.

    Each turn answers the one before it; rows of the same turn are one message, and rows without
    a turn come last.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    messages = turns.select(F.col("conv_id").alias("tree"), turn.alias("message"), "role", "text")
    parent = F.lag("message").over(Window.partitionBy("tree").orderBy("message"))
    replies = messages.select("tree", "message").distinct().select("tree", "message", parent.alias("parent"), F.lit(0.0).alias("score"))
    return conversations(replies, messages).withColumnRenamed("tree", "conv_id")


def _contents(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, places in zip(formatted, spans):
        turns = read_turns(text)
        learned = "".join(unescape(text[p["start"] : p["end"]]) for p in places)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{r}\n{t}\n" for r, t in turns), learned)]
        rows.append((len(turns), digests[0], len(learned), digests[1], len(text)))
    return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def contents() -> Column:
    """A summary of a formatted conversation, read back from columns ``formatted`` and
    ``loss_spans``: turns, learned characters, and digests of both."""
    return F.pandas_udf(_contents, _CONTENTS)("formatted", "loss_spans")
