"""Repair of transcripts against a search over all edits."""

import hashlib
import heapq
import random
import re

from playlog.llm.conversations import repair_conversations, repaired_turns

SPACE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """(cost, audit, repaired) by searching edit by edit, the cheapest and then the ASCII-least audit first."""
    seen, faults = set(), []
    for role, text in turns:
        bare = text.strip(SPACE)
        faults.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "-")
        seen.add((role, text))
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, i, out = heapq.heappop(queue)
        roles = "".join(role[:1] or "?" for role, _ in out)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in out), faults
        if (i, roles[-1:]) in done or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        done.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", i, (*out, (role, ""))))
        if i < len(turns):
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, out))
            if faults[i] in "t-":
                extra = 5 * (faults[i] == "t")
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, (*out, turns[i])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", i + 1, (*out, (role, turns[i][1]))))


def made_up(rng, n):
    """Made-up turns with all kinds of faults."""
    roles = ["user", "assistant"] * 4 + ["system", "tool", ""]
    texts = ["Yes.", "No!", "Why?  ", "and then", " \n", "", "Well."]
    return [(rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Text {rng.random()}.") for _ in range(n)]


def check(spark, convs):
    rows = [(c, i, role, text) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert len(found) == len(convs)
    for c, turns in convs.items():
        cost, audit, text, faults = cheapest(turns)
        r, initials = found[c], [role[:1] for role, _ in turns]
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in "bdt"]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.gaps == 0
    return df


def test_equals_search_over_all_edits(spark):
    rng = random.Random(2)
    convs = {c: made_up(rng, rng.randrange(1, 14)) for c in range(400)}
    df = check(spark, convs)
    kept = {}
    for r in sorted(repaired_turns(df).collect(), key=lambda r: r.place):
        kept.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for c, turns in convs.items():
        assert "\n".join(kept.get(c, [])) == cheapest(turns)[2]


def test_one_transcript_over_many_tasks(spark):
    rng = random.Random(4)
    check(spark, {1: made_up(rng, 9000), 2: made_up(rng, 3), 3: [("user", "Same.")] * 3000})


def test_odd_rows(spark):
    rows = [(1, None, None, None, 1), (1, 7, "user", "Hi.", 2), (1, 7, "user", "Hi.", 3), (1, 9, "assistant", "Hello.", 4)]
    rows += [(2, 5, None, None, 5), (None, 1, "user", "Lost.", 6)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part long")
    found = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert (found[1].audit, found[1].gaps, found[1].blank, found[1].duplicate, found[1].cost) == ("DKDK", 1, 1, 1, 4)
    assert (found[2].audit, found[2].gaps, found[2].cost) == ("D", 0, 2)
    assert repair_conversations(df.where("part > 6")).count() == 0
