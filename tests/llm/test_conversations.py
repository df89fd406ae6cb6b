"""The repair against a search of all edits. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from cairn.llm.conversations import audit_repairs, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile(r"(s?(ua)+)?")


def searched(rows):
    """Gaps, faults, cost, audit and text of one conversation, by trying edits in order of cost and letters."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    seen, marked, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else ""
        seen.add((role, text))
        counts[fault] = counts.get(fault, 0) + 1
        marked.append((role, text, fault))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    heap, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, out = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in out)
        if at == len(rows) and SOUND.fullmatch(initials):
            text = "\n".join(f"{role}:{text}" for role, text in out)
            return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()
        if (at, initials[-1:], len(out) == 0) in done or not re.fullmatch(r"(s?(ua)*u?)?", initials):
            continue
        done.add((at, initials[-1:], len(out) == 0))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, (*out, (role, ""))))
        if at < len(rows):
            role, text, fault = marked[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 2, audit + "R", at + 1, (*out, (new, text))))


def made_up(seed, length):
    draw = random.Random(seed)
    rows = []
    for turn in range(length):
        role = draw.choice(["user", "assistant"] * 3 + ["system", "User", None, "unit", ""])
        text = draw.choice(["Yes.", "No!", "cut off", " \t\n", None, "", f"line {turn}.\n", f"Ünï {turn}?", "a "])
        rows += [(draw.choice([turn, turn, turn + 2, None]), role, text)] * draw.choice([1, 1, 1, 2])
    return rows


def audits(spark, given, piece_turns):
    frame = spark.createDataFrame([(conv, *row) for conv, rows in given.items() for row in rows], SCHEMA).repartition(3)
    return {r.conv_id: tuple(r)[1:] for r in audit_repairs(repair_conversations(frame, piece_turns)).collect()}


@pytest.mark.parametrize("piece", [3, 1000])
def test_repairs_match_a_search_of_all_edits(spark, piece):
    given = {n: made_up(n, n % 9 + 1) for n in range(120)} | {200 + n: made_up(n, 60) for n in range(3)}
    found = audits(spark, given, piece)
    assert found.keys() == given.keys()
    for conv, rows in given.items():
        assert found[conv] == searched(rows), (conv, rows)


def test_one_long_conversation_is_mended_in_pieces(spark):
    rows = [(n, "assistant" if n % 2 else "user", f"Turn {n}.") for n in range(4000) if n != 2000] + [(5000 + n, "user", " ") for n in range(300)]
    frame = spark.createDataFrame([(7, *row) for row in rows], SCHEMA)
    pieces = repair_conversations(frame, 50)
    assert pieces.count() > 50
    found = audit_repairs(pieces).first()
    assert (found.gaps, found.blank, found.cost) == (1001, 300, 2 + 900)
    assert found.audit == "K" * 2000 + "I" + "K" * 1999 + "D" * 300
    assert repaired_turns(pieces).count() == 4000


def test_empty_table_null_keys_and_text_keys(spark):
    assert audit_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
    rows = [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hello."), ("b", 0, "user", "x." * 300_000)]
    found = {r.conv_id: r.audit for r in audit_repairs(repair_conversations(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"))).collect()}
    assert found == {None: "KK", "b": "KI"}
