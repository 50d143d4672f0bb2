"""Reply trees and chat formatting. All messages are made up for the tests."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from tallyframe.llm import chat

PIECES = st.lists(st.sampled_from(["<turn:", "</turn>", "\\", "\n", ">", "<", "turn:", "user", "é", "</turn:", " "]), max_size=12).map("".join)


@given(st.lists(st.tuples(st.one_of(st.just("assistant"), PIECES), PIECES), max_size=5))
def test_formatting_can_be_undone(turns):
    text, spans = chat.format_turns(turns)
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]


def all_branches(rows, keep):
    """Every root-to-leaf path by plain recursion, best mean score first."""
    known = {(r[0], r[1]): r for r in rows}
    answers: dict = {}
    for r in known.values():
        has_parent = r[2] != r[1] and (r[0], r[2]) in known
        answers.setdefault((r[0], r[2] if has_parent else None), []).append(r)

    def down(path):
        below = answers.get((path[-1][0], path[-1][1]), [])
        return [p for r in below for p in down([*path, r])] if below else [path]

    out = {}
    for tree in {r[0] for r in rows}:
        paths = [p for r in answers.get((tree, None), []) for p in down([r])]
        paths.sort(key=lambda p: (-sum(r[3] or 0 for r in p) / len(p), p[-1][1]))
        for i, path in enumerate(paths[:keep], 1):
            out[tree, i] = [r[1] for r in path]
    return out


def test_branches_equal_plain_recursion(spark):
    rng = random.Random(1)
    rows = [(t, m, rng.randrange(m) if m else None, float(rng.randrange(8))) for t in range(12) for m in range(rng.randint(1, 25))]
    rows += [(50, m, m - 1, 1.0) for m in range(100)]  # one long chain; its first parent is missing
    rows += [(51, 0, None, None), *[(51, m, 0, float(m)) for m in range(1, 300)]]  # one message with very many answers
    rows += [(52, 1, 1, 0.0), (53, 1, 2, 0.0), (53, 2, 1, 0.0), (53, 3, 2, 0.0)]  # an answer to itself, and a circle
    replies = spark.createDataFrame(rows + rows[:3], "tree long, message long, parent long, score double")
    got: dict = {}
    for r in chat.branches(replies, 5).orderBy("at").collect():
        got.setdefault((r["tree"], r["branch"]), []).append(r["message"])
    assert got == all_branches(rows, 5)
    assert not [k for k in got if k[0] == 53]


def test_conversations_of_a_tree(spark):
    rows = [(1, 0, None, 1.0, "user", "Hi"), (1, 1, 0, 5.0, "assistant", "Good </turn>"), (1, 2, 0, 1.0, "assistant", None), (1, 3, 2, 1.0, None, "?")]
    table = spark.createDataFrame(rows, "tree long, message long, parent long, score double, role string, text string")
    got = chat.conversations(table.select("tree", "message", "parent", "score"), table).orderBy("branch").collect()
    assert [chat.read_turns(r["formatted"]) for r in got] == [
        [("user", "Hi"), ("assistant", "Good </turn>")],
        [("user", "Hi"), ("assistant", ""), ("", "?")],
    ]
    assert [r["score"] for r in got] == [3.0, 1.0]


def test_plain_dialogues(spark):
    rows = [(1, 2, "user", "c"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 1, "assistant", "b"), (1, None, "user", "z"), (2, None, None, None)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, message int")
    got = {r["conv_id"]: r["formatted"] for r in chat.format_dialogues(table).collect()}
    assert [t for _, t in chat.read_turns(got[1])] == ["a", "b", "b", "c", "z"]
    assert chat.read_turns(got[2]) == [("", "")]
    assert chat.format_dialogues(table.where("false")).count() == 0
