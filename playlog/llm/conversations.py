"""Repairs the structure of chat transcripts at the least cost of edits.

A good transcript has an optional system turn, then user and assistant turns in
pairs.  Reading roles up to some turn leaves one of four states, and each turn
offers edits that lead from a state to another: keep it, give it another role,
delete it, with new turns inserted before it.  The cheapest edits are found by
divide and conquer: costs of all states run forward from the start and backward
from the end, meet in the middle, and the best crossing splits the transcript
into two smaller ones.  Space stays linear, and no table of all choices is kept.

Of equally cheap edits the ones first in ASCII order win.  Edits up to a turn
that lead to different states are never the same nor the beginning of one
another, so the order of the forward halves alone decides between crossings; the
forward pass carries each state's place in that order.

A transcript of any length is handled in pieces of at most a thousand turns.
Each piece is summed up as what it costs from any state to any other, which is
again a step; the same search over these steps says in which states the pieces
meet, and then every piece is repaired by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice, pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.session import WorkTables

#: States: nothing read, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
REROLE, DELETE, TRUNCATED, INSERT = 1, 2, 5, 5
PIECE = 1000
SPACE = " \t\n\x0b\x0c\r"
#: Role initials of neighbours that may follow each other.
LEGAL = ["su", "ua", "au"]

#: A step lists (from state, to state, cost, order among the edits from that state).
Step = tuple[tuple[int, int, int, object], ...]


def _after(state: int, role: str) -> int | None:
    """The state that a turn with this role initial leads to."""
    if role == "s":
        return SYSTEM if state == START else None
    if role == "u":
        return USER if state != USER else None
    return ASSISTANT if role == "a" and state == USER else None


def _next_new(state: int) -> tuple[str, int]:
    """Role of the turn that can be inserted in a state, and the state after it."""
    return ("a", ASSISTANT) if state == USER else ("u", USER)


def _turn_edits(kind: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest (cost, edits) between any two states for a turn of a kind: its role initial, then its fault."""
    role, fault = kind
    out: dict[tuple[int, int], tuple[int, str]] = {}
    for start in STATES:
        state = start
        for inserted in range(3):
            ends = [(state, DELETE, "D")]
            if fault not in "bd":
                extra = TRUNCATED * (fault == "t")
                ends += [(_after(state, role), extra, "K"), (_next_new(state)[1], REROLE + extra, "R")]
            for end, cost, edit in ends:
                if end is not None:
                    way = (cost + INSERT * inserted, "I" * inserted + edit)
                    out[start, end] = min(way, out.get((start, end), way))
            state = _next_new(state)[1]
    return out


#: Role initials other than s, u and a are written as a question mark; faults are blank, duplicate, truncated or none.
EDITS = {role + fault: _turn_edits(role + fault) for role in "sua?" for fault in "bdt-"}
STEPS: dict[str, Step] = {k: tuple((*ends, *way) for ends, way in edits.items()) for k, edits in EDITS.items()}
#: Turns to insert after the last one, by state.
TAIL = {state: "I" * n for state, n in ((START, 0), (SYSTEM, 2), (USER, 1), (ASSISTANT, 0))}


def _forward(steps: Iterable[Step], start: int) -> dict[int, tuple[int, int]]:
    """(least cost, place of its edits in ASCII order) of every state that can be reached."""
    ahead = {start: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for a, b, cost, order in step:
            if a in ahead:
                so_far, place = ahead[a]
                way = (so_far + cost, place, order)
                if b not in best or way < best[b]:
                    best[b] = way
        places = sorted(best, key=lambda b: best[b][1:])
        ahead = {b: (best[b][0], places.index(b)) for b in best}
    return ahead


def _backward(steps: Sequence[Step], end: int) -> dict[int, int]:
    """Least cost from every state to ``end``."""
    behind = {end: 0}
    for step in reversed(steps):
        before: dict[int, int] = {}
        for a, b, cost, _ in step:
            if b in behind:
                before[a] = min(cost + behind[b], before.get(a, cost + behind[b]))
        behind = before
    return behind


def _states(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The state after each step on the best way from ``start`` to ``end``."""
    if len(steps) <= 1:
        return [end] * len(steps)
    middle = len(steps) // 2
    behind = _backward(steps[middle:], end)
    ways = _forward(steps[:middle], start).items()
    _, _, state = min((cost + behind[s], place, s) for s, (cost, place) in ways if s in behind)
    return _states(steps[:middle], start, state) + _states(steps[middle:], state, end)


def _kinds(kinds: str) -> list[str]:
    return [kinds[i : i + 2] for i in range(0, len(kinds), 2)]


@lru_cache(10_000)
def _summary(kinds: str) -> Step:
    """A piece as a single step."""
    steps = [STEPS[k] for k in _kinds(kinds)]
    return tuple((a, b, *way) for a in STATES for b, way in _forward(steps, a).items())


@lru_cache(10_000)
def turn_edits(kinds: str, start: int, end: int) -> tuple[str, ...]:
    """The best edits of each turn of a piece that is entered and left in the given states."""
    turns = _kinds(kinds)
    states = _states([STEPS[k] for k in turns], start, end)
    return tuple(EDITS[k][a, b][1] for k, a, b in zip(turns, [start, *states], states))


def meeting_states(steps: Sequence[Step]) -> tuple[int, list[int]]:
    """(least cost of the whole repair, the state after each piece)."""
    ways = _forward(steps, START).items()
    cost, _, end = min((cost + INSERT * len(TAIL[s]), place, s) for s, (cost, place) in ways)
    return cost, _states(steps, START, end)


def _repaired(edits: Iterable[str], turns: Iterable[tuple[str, str]], state: int) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns that the edits leave."""
    for edit, (role, text) in zip(edits, turns):
        for letter in edit:
            if letter == "K":
                state = _after(state, role[:1])
                yield role, text
            elif letter != "D":
                new, state = _next_new(state)
                yield {"u": "user", "a": "assistant"}[new], text if letter == "R" else ""


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
FAULTS = {"blank": "b", "duplicate": "d", "truncated": "t"}
PLACE = "conv_id string, part long, number long"
PIECE_ROW = f"{PLACE}, kinds string, first_turn long, last_turn long, turns long, step array<long>, roles array<string>, texts array<string>"
PLAN_ROW = f"{PLACE}, start long, end long, tail string, " + ", ".join(f"{c} long" for c in COUNTS)
REPAIRED_ROW = f"{PLACE}, audit string, roles array<string>, texts array<string>"
REPORT_ROW = "conv_id string, audit string, repaired_sha256 string"

Batches = Iterator[pa.RecordBatch]


def _rows(batches: Batches) -> Iterator[dict]:
    """Rows of Arrow batches, a few at a time as Python values."""
    return (row for b in batches for i in range(0, len(b), 256) for row in b.slice(i, 256).to_pylist())


def _mapped(df: DataFrame, rows_of: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Maps the rows of each partition in their order; batches of about a megabyte bound the memory."""
    columns = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Batches) -> Batches:
        held, size = [], 0
        for row in rows_of(_rows(batches)):
            held.append(row)
            size += 200 + sum(map(len, row.get("texts") or ()))
            if size > 1 << 20:
                yield pa.RecordBatch.from_pylist(held, arrow)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, arrow)

    kinds = {"string": pa.string(), "long": pa.int64(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    arrow = pa.schema([(c, kinds[field.split()[1]]) for c, field in zip(columns, schema.split(", "))])
    return df.mapInArrow(run, schema)


def _cut(turns: Iterator[dict]) -> Iterator[dict]:
    """Sorted turns as pieces of one transcript, each with what it costs between any two states."""
    part, number = TaskContext.get().partitionId(), 0
    for conv_id, own in groupby(turns, lambda t: t["conv_id"]):
        while piece := list(islice(own, PIECE)):
            number += 1
            times = [t["turn"] for t in piece if t["turn"] is not None]
            kinds = "".join(t["kind"] for t in piece)
            yield {
                "conv_id": conv_id,
                "part": part,
                "number": number,
                "kinds": kinds,
                "first_turn": times[0] if times else None,
                "last_turn": times[-1] if times else None,
                "turns": len(set(times)),
                "step": [x for way in _summary(kinds) for x in way],
                "roles": [t["role"] for t in piece],
                "texts": [t["text"] for t in piece],
            }


def _plan(pieces: Iterator[dict]) -> Iterator[dict]:
    """The states in which the pieces of each transcript meet, and the transcript's counts."""
    for conv_id, own in groupby(pieces, lambda p: p["conv_id"]):
        held = list(own)
        cost, states = meeting_states([tuple(zip(*[iter(p["step"])] * 4)) for p in held])
        timed = [p for p in held if p["turns"]]
        counts = {fault: sum(p[fault] for p in held) for fault in FAULTS}
        counts["illegal"] = sum(p["illegal"] for p in held) + sum(a["last"] + b["first"] not in LEGAL for a, b in pairwise(held))
        # a turn number on both sides of a cut is one
        twice = sum(a["last_turn"] == b["first_turn"] for a, b in pairwise(timed))
        span = timed[-1]["last_turn"] - timed[0]["first_turn"] + 1 if timed else 0
        counts["gaps"] = span - sum(p["turns"] for p in timed) + twice
        for i, (piece, start, end) in enumerate(zip(held, [START, *states], states), 1):
            place = {"conv_id": conv_id, "part": piece["part"], "number": piece["number"]}
            yield {**place, "start": start, "end": end, "tail": TAIL[end] if i == len(held) else "", "cost": cost, **counts}


def _repair(pieces: Iterator[dict]) -> Iterator[dict]:
    """Each piece repaired between its states."""
    for p in pieces:
        edits = turn_edits(p["kinds"], p["start"], p["end"])
        turns = [*zip(p["roles"], p["texts"]), ("", "")]
        left = list(_repaired([*edits, p["tail"]], turns, p["start"]))
        yield {
            "conv_id": p["conv_id"],
            "part": p["part"],
            "number": p["number"],
            "audit": "".join(edits) + p["tail"],
            "roles": [role for role, _ in left],
            "texts": [text for _, text in left],
        }


def _digest(pieces: Iterator[dict]) -> Iterator[dict]:
    """Audit and digest of each transcript, read piece by piece."""
    for conv_id, own in groupby(pieces, lambda p: p["conv_id"]):
        audit, digest, first = [], hashlib.sha256(), True
        for p in own:
            audit.append(p["audit"])
            for role, text in zip(p["roles"], p["texts"]):
                digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
                first = False
        yield {"conv_id": conv_id, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def classified_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and ``kind``: the role's initial and the first fault that holds."""
    blank = F.lit(" ")
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("string").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", blank).alias("role"),
        F.coalesce("text", blank).alias("text"),
    )
    rows = rows.withColumn("hash", F.xxhash64("text")).withColumn("hash2", F.xxhash64(F.lit(1), "text"))
    earlier = Window.partitionBy("conv_id", "role", "hash", "hash2").orderBy("turn")
    bare = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(bare == "", "b").when(F.col("copy") > 1, "d").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    )
    kind = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault)
    return rows.withColumn("copy", F.row_number().over(earlier)).withColumn("kind", kind)


def _repaired_pieces(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plan of every transcript, and its repaired pieces."""
    work = WorkTables(turns.sparkSession, "conversations")
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # equal turns differ by the number of their copy, so even a transcript of equal turns is cut evenly
    order = ["conv_id", "turn", "role", "hash", "copy"]
    ordered = classified_turns(turns).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    pieces = work.save(_mapped(ordered.select("conv_id", "turn", "role", "text", "kind"), _cut, PIECE_ROW))
    initials = F.regexp_extract_all("kinds", F.lit("(.)."), F.lit(1))
    pairs = F.zip_with(F.slice(initials, 1, F.size(initials) - 1), F.slice(initials, 2, F.size(initials)), lambda a, b: F.concat(a, b))
    counts = [F.regexp_count("kinds", F.lit(letter)).alias(fault) for fault, letter in FAULTS.items()]
    skinny = pieces.select(
        "conv_id",
        "part",
        "number",
        "first_turn",
        "last_turn",
        "turns",
        "step",
        *counts,
        F.size(F.filter(pairs, lambda pair: ~pair.isin(*LEGAL))).alias("illegal"),
        F.substring("kinds", 1, 1).alias("first"),
        F.substring("kinds", -2, 1).alias("last"),
    )
    place = ["conv_id", "part", "number"]
    plan = work.save(_mapped(skinny.repartition("conv_id").sortWithinPartitions(*place), _plan, PLAN_ROW))
    repaired = _mapped(pieces.join(plan.select(*place, "start", "end", "tail"), place), _repair, REPAIRED_ROW)
    return plan, repaired


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired transcripts: conv_id, place (sorts a transcript's turns), role and text."""
    _, repaired = _repaired_pieces(turns)
    rows = repaired.select("conv_id", "part", "number", F.posexplode(F.arrays_zip("roles", "texts")).alias("at", "t"))
    place = F.struct("part", "number", "at").alias("place")
    return rows.select(F.col("conv_id").cast(turns.schema["conv_id"].dataType).alias("conv_id"), place, "t.roles", "t.texts").toDF(
        "conv_id", "place", "role", "text"
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each transcript: its faults, the cheapest edits that mend it, and a digest of the result.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored, and
    so are rows without conv_id.  Turns go by number, null first, then by role
    and a hash of the text.  A null role or text counts as one space.

    Each turn has one fault at most: blank (no text), duplicate (role and text
    came before) or truncated (does not end in a full stop, exclamation or
    question mark).  ``illegal`` counts neighbours whose roles do not follow each
    other, ``gaps`` the missing turn numbers.  ``audit`` has a letter for each
    edit, in order: Keep, Rerole, Delete, Insert.  ``repaired_sha256`` is the
    digest of the repaired turns, each as role:text, on lines of their own.
    """
    plan, repaired = _repaired_pieces(turns)
    place = ["conv_id", "part", "number"]
    digests = _mapped(repaired.repartition("conv_id").sortWithinPartitions(*place), _digest, REPORT_ROW)
    counts = plan.select("conv_id", *COUNTS).distinct()
    whole = F.col("conv_id").cast(turns.schema["conv_id"].dataType).alias("conv_id")
    return counts.join(digests, "conv_id").select(whole, *COUNTS, "audit", "repaired_sha256")
