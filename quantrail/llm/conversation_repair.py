"""Repair of conversations whose turns are missing, blank, repeated or out of role.

A sound conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn.  The cheapest edits that lead there are found by dynamic
programming over four states: at the start, and after a system, user or assistant
turn.  Among equally cheap edits the alphabetically least string of initials wins.

Costs are kept only at checkpoints.  Each turn becomes one character, and the ordered
turns of a conversation are cut into chunks.  A chunk is summed up by its cheapest
cost between any two states, which gives the cost vector at its end, its checkpoint.
Inside a chunk vectors are again kept at every square root of its length only; a walk
forward recomputes those between two checkpoints and emits the edits.  So even a
conversation that makes up a large part of the table is worked out in many tasks, and
none of them holds more than a chunk of it.  Texts move once, to be edited in order.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import isqrt

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantrail.session import materialize

#: Costs of edits, and what a truncated turn costs if it stays.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: Turns in a chunk.
CHUNK = 4096

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn that is due in each state, if that is no system turn.
DUE = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Characters of turns: four roles (the last is any other), each sound, to be deleted, or truncated.
ROLES, FAULTS = ("system", "user", "assistant"), (None, "deleted", "truncated")
FAR = 1 << 40

Costs = tuple[int, int, int, int]


def with_inserts(costs: list[int]) -> Costs:
    """``costs`` of going on with a turn, or with inserted ones first."""
    user = min(costs[USER], INSERT + costs[ASSISTANT])
    assistant = min(costs[ASSISTANT], INSERT + costs[USER])
    return min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant


#: Costs after the last turn: a conversation ends at the start or after an assistant turn.
END = with_inserts([0, FAR, FAR, 0])


def kept_state(state: int, role: int) -> int | None:
    """The state after a turn whose role is kept, or None if it is not due."""
    if role == 0:
        return SYSTEM if state == START else None
    return DUE[state] if role == DUE[state] - 1 else None


def before_turn(turn: str, costs: Costs) -> Costs:
    """The costs before a turn, given those after it."""
    role, fault = divmod(ord(turn) - 65, 3)
    best = [DELETE + c for c in costs]
    if fault != 1:
        stay = TRUNCATED if fault else 0
        for state in range(4):
            kept = kept_state(state, role)
            best[state] = min(best[state], stay + REROLE + costs[DUE[state]], FAR if kept is None else stay + costs[kept])
    return with_inserts(best)


@lru_cache(maxsize=10_000)
def between(turns: str) -> tuple[int, ...]:
    """The least cost of a chunk from each state to each state, row by row."""
    columns = []
    for last in range(4):
        costs = tuple(0 if state == last else FAR for state in range(4))
        for turn in reversed(turns):
            costs = before_turn(turn, costs)
        columns.append(costs)
    return tuple(min(FAR, columns[last][first]) for first in range(4) for last in range(4))


@lru_cache(maxsize=10_000)
def walk(turns: str, end: Costs, state: int, last: bool) -> tuple[int, str]:
    """The state after a chunk and its edits, given the costs at its end."""
    step = isqrt(len(turns)) + 1
    starts = range(0, len(turns), step)
    checkpoints, costs = {len(turns): end}, end
    for at in range(len(turns) - 1, -1, -1):
        costs = before_turn(turns[at], costs)
        if at % step == 0:
            checkpoints[at] = costs
    edits = []
    for first, stop in pairwise([*starts, len(turns)]):
        vectors = [checkpoints[stop]]
        for turn in reversed(turns[first:stop]):
            vectors.append(before_turn(turn, vectors[-1]))
        for turn in turns[first:stop]:
            now, after = vectors.pop(), vectors[-1]
            role, fault = divmod(ord(turn) - 65, 3)
            stay = TRUNCATED if fault else 0
            while True:
                kept = kept_state(state, role)
                if now[state] == DELETE + after[state]:
                    edits.append("D")
                elif now[state] == INSERT + now[DUE[state]]:
                    edits.append("I")
                    state = DUE[state]
                    continue
                elif kept is not None and now[state] == stay + after[kept]:
                    edits.append("K")
                    state = kept
                else:
                    edits.append("R")
                    state = DUE[state]
                break
    while last and state not in (START, ASSISTANT):
        edits.append("I")
        state = DUE[state]
    return state, "".join(edits)


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of ordered turns: their characters and the place of the first one."""
    number = TaskContext.get().partitionId() << 33
    held: dict | None = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            code = row.pop("code")
            if held and held["conversation"] == row["conversation"] and len(held["turns"]) < CHUNK:
                held["turns"].append(code)
                continue
            if held:
                done.append(held)
            held = {**row, "chunk": number, "turns": [code]}
            number += 1
        if done:
            yield chunk_batch(done, batch.schema)
    if held:
        yield chunk_batch([held], batch.schema)


def chunk_batch(chunks: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    fields = [schema.field(k) for k in ("conversation", "turn", "role", "digest")] + [pa.field("chunk", pa.int64()), pa.field("turns", pa.string())]
    return pa.RecordBatch.from_pylist([{**c, "turns": "".join(c["turns"])} for c in chunks], pa.schema(fields))


def costs_between(turns: pa.Array) -> pa.Array:
    return pa.array((between(t) for t in turns.to_pylist()), pa.list_(pa.int64()))


def checkpoints(chunks: pa.Array) -> pa.Array:
    """The costs at the end of each chunk of a conversation."""
    rows = []
    for chunk_list in chunks.to_pylist():
        costs, found = END, []
        for i in range(len(chunk_list) - 1, -1, -1):
            found.append({"chunk": chunk_list[i]["chunk"], "costs": costs, "first": i == 0, "last": i == len(chunk_list) - 1})
            m = chunk_list[i]["between"]
            costs = tuple(min(m[4 * a + b] + costs[b] for b in range(4)) for a in range(4))
        rows.append(found)
    return pa.array(rows, pa.list_(pa.struct({"chunk": pa.int64(), "costs": pa.list_(pa.int64()), "first": pa.bool_(), "last": pa.bool_()})))


def walks(turns: pa.Array, costs: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    """The walk through a chunk from each state; the first chunk only has one."""
    rows = []
    for t, c, a, b in zip(turns.to_pylist(), costs.to_pylist(), first.to_pylist(), last.to_pylist()):
        found = (walk(t, tuple(c), state, b) for state in range(1 if a else 4))
        rows.append([{"state": state, "edits": edits} for state, edits in found])
    return pa.array(rows, pa.list_(pa.struct({"state": pa.int32(), "edits": pa.string()})))


def edits_of(chunks: DataFrame) -> DataFrame:
    """``chunks`` with their ``edits`` and the state they start from."""
    sum_up = F.arrow_udf(costs_between, "array<bigint>")
    find_ends = F.arrow_udf(checkpoints, "array<struct<chunk:bigint,costs:array<bigint>,first:boolean,last:boolean>>")
    find_walks = F.arrow_udf(walks, "array<struct<state:int,edits:string>>")
    summed = chunks.select("conversation", F.struct("chunk", sum_up("turns").alias("between")).alias("one"))
    ends = summed.groupBy("conversation").agg(F.sort_array(F.collect_list("one")).alias("all")).select(F.inline(find_ends("all")))
    walked = chunks.join(ends, "chunk").withColumn("walks", find_walks("turns", "costs", "first", "last"))
    walked = materialize(walked.drop("costs", "last"), "walks")
    # From chunk to chunk only the state is handed on.
    steps = walked.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("chunk", F.col("walks.state").alias("next")))).alias("all"))
    start = F.struct(F.lit(0).alias("state"), F.array().cast("array<struct<chunk:bigint,state:int>>").alias("seen"))
    go_on = lambda s, c: F.struct(c["next"][s["state"]].alias("state"), F.array_append(s["seen"], F.struct(c["chunk"].alias("chunk"), s["state"].alias("state"))).alias("seen"))
    states = steps.select(F.inline(F.aggregate("all", start, go_on)["seen"]))
    return walked.join(states, "chunk").withColumn("edits", F.expr("walks[state].edits")).drop("walks", "first")


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per edit: the turn it applies to, and the role and text it leaves.

    Columns are ``conversation, edit, fault, turn, old_role, role, text``.  ``edit`` is
    K (keep), R (change the role), D (delete) or I (insert an empty turn).  ``fault``
    is the first that holds: ``blank``, ``duplicate`` (role and text were seen earlier)
    or ``truncated`` (no closing punctuation).  A conversation's rows stay together
    in one partition and in order.

    Turns are ordered by number, null first, then by role and text.  A null text is
    blank, a null role is none of the three.  Rows with a null conversation are one
    conversation.  An empty table gives no edits; other columns are left out.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("digest", F.md5(F.col("text").cast("binary")))
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
    light = rows.select("conversation", "turn", "role", "digest", fault.alias("fault"))
    again = F.expr("row_number() OVER (PARTITION BY conversation, role, digest ORDER BY turn) > 1")
    kind = F.when(F.col("again") | F.coalesce(F.col("fault") == "blank", F.lit(False)), 1).when(F.col("fault").isNotNull(), 2).otherwise(0)
    number = F.when(F.col("role").isin(*ROLES), F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")) - 1).otherwise(3)
    coded = light.withColumn("again", again).withColumn("code", F.char(65 + 3 * number + kind))
    order = ["conversation", "turn", "role", "digest", "again"]
    in_order = coded.repartitionByRange(*order).sortWithinPartitions(*order).select(*order[:-1], "code")
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    key = ", ".join(f"{c} {types[c]}" for c in order[:-1])
    chunks = materialize(in_order.mapInArrow(cut, f"{key}, chunk long, turns string"), "chunks")

    edits = edits_of(chunks).select(*order[:-1], "chunk", "state", "turns", "edits")
    both = rows.unionByName(edits, allowMissingColumns=True)
    # A chunk's edits come just before its first turn.
    dealt = both.repartition("conversation").sortWithinPartitions(*order[:-1], F.col("chunk").asc_nulls_last())
    found = f"conversation {types['conversation']}, edit string, fault string, turn {types['turn']}, old_role string, role string, text string"
    return dealt.mapInArrow(apply_edits, found)


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit turns in order; their chunks' edits come before them."""
    waiting: deque = deque()
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["edits"] is not None:
                waiting.append([row["state"], row["edits"], 0, row["turns"], 0])
                continue
            chunk = waiting[0]
            state, edits, at, turns, taken = chunk
            common = {"conversation": row["conversation"]}
            while edits[at] == "I":
                state = DUE[state]
                rows.append({**common, "edit": "I", "role": ROLE[state], "text": ""})
                at += 1
            code = (ord(turns[taken]) - 65) % 3
            fault = FAULTS[code] if code != 1 else ("duplicate" if row["text"].strip(" \t\n\v\f\r") else "blank")
            edit = edits[at]
            new = {"D": None, "K": row["role"], "R": ROLE[DUE[state]]}[edit]
            if edit != "D":
                state = kept_state(state, ROLES.index(new))
            rows.append({**common, "edit": edit, "fault": fault, "turn": row["turn"], "old_role": row["role"], "role": new, "text": row["text"]})
            at, taken = at + 1, taken + 1
            if taken == len(turns):
                for _ in edits[at:]:
                    state = DUE[state]
                    rows.append({**common, "edit": "I", "role": ROLE[state], "text": ""})
                waiting.popleft()
            else:
                chunk[0], chunk[2], chunk[4] = state, at, taken
        text = pa.string()
        schema = pa.schema([batch.schema.field("conversation"), ("edit", text), ("fault", text), batch.schema.field("turn"), ("old_role", text), ("role", text), ("text", text)])
        yield pa.RecordBatch.from_pylist(rows, schema)


class Summary:
    """What is known of a conversation after some of its edits."""

    def __init__(self, conversation):
        self.conversation, self.edits, self.text = conversation, [], hashlib.sha256()
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = self.kept = self.rows = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)

    def add(self, row: dict) -> None:
        edit, fault, turn = row["edit"], row["fault"], row["turn"]
        self.edits.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED if fault == "truncated" and edit != "D" else 0
            if self.rows:
                self.illegal += (self.role or " ")[:1] + (row["old_role"] or " ")[:1] not in ("su", "ua", "au")
            self.role = row["old_role"]
            self.rows += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if edit != "D":
            self.text.update(("\n" if self.kept else "").encode() + f"{row['role']}:{row['text']}".encode())
            self.kept += 1

    def result(self) -> dict:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return {"conversation": self.conversation, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.edits), "repaired_sha256": self.text.hexdigest()}


def summarize(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``'s result, read in its order.

    ``gaps`` counts the turn numbers missing between the first and the last one,
    ``illegal`` the neighbouring roles that cannot follow each other, ``audit`` has
    the edits' initials, and ``repaired_sha256`` is the digest of the repaired turns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, schema = None, None
        for batch in batches:
            long, text, done = pa.int64(), pa.string(), []
            schema = pa.schema([batch.schema.field("conversation"), *((c, long) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", text), ("repaired_sha256", text)])
            for row in batch.to_pylist():
                if held is None or held.conversation != row["conversation"]:
                    if held:
                        done.append(held.result())
                    held = Summary(row["conversation"])
                held.add(row)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if held:
            yield pa.RecordBatch.from_pylist([held.result()], schema)

    kind = edits.schema["conversation"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return edits.mapInArrow(run, f"conversation {kind}, {counts}, audit string, repaired_sha256 string")
