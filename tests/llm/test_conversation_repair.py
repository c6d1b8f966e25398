"""Repair of made-up conversations, short and very long ones."""

import random

from quantrail.llm import conversation_repair as R

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def test_edits_of_small_conversations(spark):
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 4, "user", " "), (1, 5, "user", "Why?"), (1, 6, "user", "Because."),
        (2, 1, "system", "Be kind."), (2, 2, "assistant", "Cut off"), (3, None, None, None),
        (None, 1, "user", "Hi."), (None, 1, "user", "Hi."), (None, 2, "assistant", "Yes.\n"),
    ]
    df = spark.createDataFrame([(*r, "a clashing name") for r in rows], SCHEMA)
    edits = R.repair(df).cache()
    found = {r.conversation: r for r in R.summarize(edits).collect()}
    assert {k: (r.audit, r.cost, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) for k, r in found.items()} == {
        1: ("KKDKR", 3, 1, 1, 0, 0, 2), 2: ("DD", 4, 0, 0, 0, 1, 1), 3: ("D", 2, 0, 1, 0, 0, 0), None: ("KDK", 2, 0, 0, 1, 0, 1),
    }
    assert [(r.role, r.text) for r in edits.where("conversation = 1 AND edit != 'D'").collect()] == [
        ("user", "Hi."), ("assistant", "Hello!"), ("user", "Why?"), ("assistant", "Because.")]
    assert R.summarize(R.repair(df.limit(0))).count() == 0


def test_a_conversation_of_many_chunks_equals_one_walk(spark):
    rng = random.Random(3)
    rows, code = [], ""
    for i in range(3 * R.CHUNK + 5):
        role = rng.choice(["user", "assistant", "system", "tool"])
        text = rng.choice([f"Text {i}.", f"Text {i}", ""])
        rows.append((7, i, role, text, None))
        kind = 1 if not text else 0 if text.endswith(".") else 2
        code += chr(65 + 3 * ("system", "user", "assistant", "tool").index(role) + kind)
    found = R.summarize(R.repair(spark.createDataFrame(rows, SCHEMA))).first()
    assert found.audit == R.walk(code, R.END, R.START, True)[1]
    costs = R.END
    for turn in reversed(code):
        costs = R.before_turn(turn, costs)
    assert found.cost == costs[R.START]
