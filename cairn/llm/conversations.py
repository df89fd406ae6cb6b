"""Mend conversations whose turns are blank, repeated, cut off or out of order, with the cheapest edits.

A sound conversation has an optional system turn, then pairs of a user and an
assistant turn. Each row is kept (free), given another role (2) or deleted (3);
an empty turn may be inserted anywhere (2). Blank and repeated rows must go, and
a cut-off row that stays costs 1 more. Among the cheapest edits the ones whose
letters (D, I, K, R) come first in the alphabet are taken.

The search is a Viterbi recursion over four states, run from the end of a
conversation to its start. Rows are sorted over all tasks, so a long
conversation lies in several pieces. Each piece starts from guessed costs at its
end. Where the true costs differ from the guess by more than a constant, the
piece is run again; a few turns suffice to make the costs at a piece's start
independent of the guess, so one or two passes settle all of them. The edits are
then traced forwards, piece by piece, from the settled costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.session import scratch_path

WHITE = " \t\n\v\f\r"
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: A piece ends after so many characters of turns that may stay, if not after ``piece_turns`` of them.
PIECE_CHARS = 4_000_000

# States: nothing written yet, and after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn, whichever may follow.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: The cheapest way to end from each state.
END = (0, 2 * INSERT, INSERT, 0)
# A turn as one byte: its role's initial, and whether it is cut off or has to go.
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
CUT, GONE = 4, 8

COUNTS = ("blank", "duplicate", "truncated", "illegal")
FACTS = ", ".join(f"{name} bigint" for name in COUNTS) + ", first_initial string, last_initial string, first_turn bigint, last_turn bigint, turns bigint"
PIECE = f"part int, no int, whole boolean, codes binary, roles array<string>, texts array<string>, audit string, cost bigint, {FACTS}"


def _kept(state: int, code: int) -> int | None:
    """The state after keeping a turn, or None where its role may not follow."""
    role = code & 3
    if role == SYSTEM:
        return SYSTEM if state == START else None
    return role if role and NEXT[state] == role else None


@lru_cache(maxsize=1 << 16)
def costs_before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cheapest way to the end from each state before a turn, given the costs after it."""
    out = []
    for state in range(4):
        ways = [DELETE + after[state]]
        if not code & GONE:
            cut = CUT_OFF if code & CUT else 0
            ways.append(RELABEL + cut + after[NEXT[state]])
            if (then := _kept(state, code)) is not None:
                ways.append(cut + after[then])
        out.append(min(ways))
    for _ in range(3):  # turns inserted before this one
        out = [min(out[state], INSERT + out[NEXT[state]]) for state in range(4)]
    return tuple(out)


def level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs without their common constant."""
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=1 << 16)
def edits_at(code: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first letters, in the alphabet, of the cheapest edits up to and with a turn, and the state behind it."""
    before, letters = costs_before(code, after), ""
    cut = CUT_OFF if code & CUT else 0
    while True:
        if before[state] == DELETE + after[state]:
            return letters + "D", state
        if before[state] == INSERT + before[NEXT[state]]:
            letters, state = letters + "I", NEXT[state]
            continue
        then = None if code & GONE else _kept(state, code)
        if then is not None and before[state] == cut + after[then]:
            return letters + "K", then
        return letters + "R", NEXT[state]


def costs_at_start(codes: bytes, end: tuple[int, ...]) -> tuple[int, ...]:
    """The levelled costs before the first of some turns, given those behind the last."""
    for code in reversed(codes):
        end = level(costs_before(code, end))
    return end


def trace(codes: bytes, end: tuple[int, ...], state: int) -> tuple[list[str], int, int]:
    """Each turn's letters, what they cost, and the last state."""
    behind = [end]
    for code in reversed(codes):
        behind.append(level(costs_before(code, behind[-1])))
    out, cost = [], 0
    for code, after in zip(codes, behind[-2::-1]):
        letters, state = edits_at(code, after, state)
        last = letters[-1]
        cost += INSERT * (len(letters) - 1) + {"D": DELETE, "K": 0, "R": RELABEL}[last] + (CUT_OFF if last != "D" and code & CUT else 0)
        out.append(letters)
    return out, cost, state


def mend(codes: bytes, roles: list[str], texts: list[str], end: tuple[int, ...], state: int, last: bool) -> dict:
    """The mended turns of a piece. ``roles`` and ``texts`` are those of turns that may stay."""
    letters, cost, behind = trace(codes, end, state)
    if last:
        while END[behind]:
            letters, cost, behind = [*letters, "I"], cost + INSERT, NEXT[behind]
    stay, new_roles, new_texts = iter(zip(roles, texts)), [], []
    for code, some in zip([*codes, *[GONE] * (len(letters) - len(codes))], letters):
        role, text = next(stay) if not code & GONE else ("", "")
        for letter in some:
            if letter == "D":
                continue
            state = _kept(state, code) if letter == "K" else NEXT[state]
            new_roles.append(role if letter == "K" else ROLE[state])
            new_texts.append("" if letter == "I" else text)
    return {"roles": new_roles, "texts": new_texts, "audit": "".join(letters), "cost": cost}


class Piece:
    """Turns of one conversation in a row, gathered until the piece is full."""

    def __init__(self, conversation, part: int, no: int):
        self.found = {"conv_id": conversation, "part": part, "no": no, "turns": 0, "first_turn": None, "last_turn": None,
                      "first_initial": None, "last_initial": None, **dict.fromkeys(COUNTS, 0)}
        self.codes, self.roles, self.texts, self.chars = bytearray(), [], [], 0

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        found, solid = self.found, text.rstrip(WHITE)
        fault = "blank" if not solid else "duplicate" if repeated else "truncated" if solid[-1] not in ".!?" else None
        if fault:
            found[fault] += 1
        initial = role[:1]
        if found["last_initial"] is None:
            found["first_initial"] = initial
        else:
            found["illegal"] += found["last_initial"] + initial not in ("su", "ua", "au")
        found["last_initial"] = initial
        if turn is not None and turn != found["last_turn"]:
            found["first_turn"] = turn if found["first_turn"] is None else found["first_turn"]
            found["last_turn"], found["turns"] = turn, found["turns"] + 1
        gone = fault in ("blank", "duplicate")
        self.codes.append(INITIALS.get(initial, 0) | (CUT if fault == "truncated" else 0) | (GONE if gone else 0))
        if not gone:
            self.roles.append(role)
            self.texts.append(text)
            self.chars += len(text)

    def full(self, most_turns: int) -> bool:
        return len(self.texts) >= most_turns or self.chars >= PIECE_CHARS

    def row(self, whole: bool) -> dict:
        if whole:
            return self.found | mend(bytes(self.codes), self.roles, self.texts, END, START, True) | {"whole": True, "codes": b""}
        return self.found | {"whole": False, "codes": bytes(self.codes), "roles": self.roles, "texts": self.texts, "audit": None, "cost": None}


def _packed(rows: Iterator[dict], kind: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of rows, cut by number and by the characters they hold."""
    some, chars = [], 0
    for row in rows:
        some.append(row)
        chars += sum(map(len, row["texts"] or ()))
        if len(some) >= 2_000 or chars >= PIECE_CHARS:
            yield pa.RecordBatch.from_pylist(some, schema=kind)
            some, chars = [], 0
    if some:
        yield pa.RecordBatch.from_pylist(some, schema=kind)


def _arrow(frame: DataFrame, ddl: str) -> tuple[str, pa.Schema]:
    """The schema of pieces with the conversation's own key type, for Spark and for Arrow."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    names = f"conv_id {frame.schema['conv_id'].dataType.simpleString()}, {ddl}"
    return names, to_arrow_schema(StructType.fromDDL(names))


def cut_into_pieces(turns: DataFrame, piece_turns: int) -> DataFrame:
    """Conversations that lie whole in one task, mended, and pieces of the others, as they are."""
    ddl, kind = _arrow(turns, PIECE)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        part, piece, before, outer = TaskContext.get().partitionId(), None, None, True
        for batch in batches:
            for row in zip(*[batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text", "seen")]):
                conversation, turn, role, text, seen = row
                if piece is None or piece.found["conv_id"] != conversation:
                    if piece is not None:  # the task's first conversation may have begun in another task
                        yield piece.row(whole=not outer and piece.found["no"] == 0)
                        outer = False
                    piece = Piece(conversation, part, 0)
                elif piece.full(piece_turns):
                    yield piece.row(whole=False)
                    piece = Piece(conversation, part, piece.found["no"] + 1)
                piece.add(turn, role, text, seen or row[:4] == before)
                before = row[:4]
        if piece is not None:
            yield piece.row(whole=False)

    head = F.left("text", F.lit(64))
    return (turns.repartitionByRange("conv_id", "turn", "role", head).sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(lambda batches: _packed(pieces(batches), kind), ddl))


def mark_repeated(turns: DataFrame) -> DataFrame:
    """Add ``seen``: an earlier turn of the conversation has the same role and text.

    First turns are found by an aggregate, which tasks combine before the
    shuffle, and joined only for texts that occur more than once.
    """
    same = turns.withColumn("_same", F.concat(F.sha2("text", 256), "role"))
    place = F.coalesce(F.col("turn"), F.lit(-(1 << 63)))  # null turns come first
    first = (same.groupBy("conv_id", "_same").agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
             .select(F.col("conv_id").alias("_conv"), F.col("_same").alias("_other"), "_first"))
    found = same.join(first, same["conv_id"].eqNullSafe(first["_conv"]) & (same["_same"] == first["_other"]), "left")
    return found.select("conv_id", "turn", "role", "text", F.coalesce(place > F.col("_first"), F.lit(False)).alias("seen"))


def _beside(pieces: DataFrame, step: int, name: str, value: Column) -> DataFrame:
    """``pieces`` with a column ``name``: the value of the piece ``step`` places further on, or null."""
    other = pieces.select(F.col("conv_id").alias("_conv"), (F.col("at") - step).alias("_at"), value.alias(name))
    return pieces.join(other, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("at") == F.col("_at")), "left").drop("_conv", "_at")


def settle(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """Find, for pieces of split conversations, the costs behind them and the state before them.

    ``pieces`` has conv_id, part, no and codes. Adds ``at`` (the piece's place in its
    conversation), ``last``, ``end`` and ``state``. Each pass is a written table.
    """
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"))  # a row for each task that holds turns
    parts = parts.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    placed = pieces.join(parts, pieces["conv_id"].eqNullSafe(parts["_conv"]) & (pieces["part"] == parts["_part"]))
    costs = "array<int>"
    run = F.udf(lambda codes, end: list(costs_at_start(bytes(codes), tuple(end))), costs)
    ends = F.udf(lambda codes, end: [trace(bytes(codes), tuple(end), state)[2] for state in range(4)], costs)

    def written(frame: DataFrame) -> DataFrame:
        frame.write.parquet(path := scratch_path(spark, "conversation-pass"))
        return spark.read.parquet(path)

    guess = F.array(*[F.lit(c) for c in END])
    now = written(placed.select("conv_id", "part", "no", "codes", (F.col("_start") + F.col("no")).alias("at"), guess.alias("end"))
                  .withColumn("start", run("codes", "end")))
    while True:  # until every piece began with the costs that the next one has at its start
        met = _beside(now, 1, "next", F.col("start")).withColumns({"true_end": F.coalesce("next", guess), "last": F.col("next").isNull()})
        if met.where("end <> true_end").isEmpty():
            break
        again = F.when(F.col("end") != F.col("true_end"), run("codes", "true_end")).otherwise(F.col("start"))
        now = written(met.withColumn("start", again).withColumn("end", F.col("true_end")).drop("next", "true_end", "last"))
    now = written(met.select("conv_id", "part", "no", "at", "last", "end", F.when(F.col("at") == 0, START).alias("state"), ends("codes", "end").alias("ends")))
    while not now.where("state is null").isEmpty():  # a piece often ends in the same state from wherever it began
        known = F.when(F.size(F.array_distinct("ends")) == 1, F.get("ends", F.lit(0))).otherwise(F.get("ends", F.col("state")))
        now = written(_beside(now, -1, "known", known).withColumn("state", F.coalesce("state", "known")).drop("known"))
    return now.drop("ends")


def repair_conversations(conversations: DataFrame, piece_turns: int = 1_000) -> DataFrame:
    """Mended conversations, in pieces of at most ``piece_turns`` turns and those deleted between, from ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are taken in order of ``turn`` (nulls first), then role and text. A
    null role or text is an empty one. A row equal to an earlier one in role and
    text is repeated, and of rows alike in all columns all but one are. An empty
    table gives an empty result; further columns are left out.

    One row per piece, ``at`` being its place in the conversation: roles and
    texts of the mended turns, audit (the letters of the edits), cost, faults
    found (blank, duplicate, truncated, illegal neighbours), the initials at its ends,
    and the first, the last and the number of different turns.
    """
    spark = conversations.sparkSession
    turns = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    path = scratch_path(spark, "conversations")
    cut_into_pieces(mark_repeated(turns), piece_turns).write.parquet(path)
    found = spark.read.parquet(path)
    split = found.where("not whole")
    settled = settle(spark, split.select("conv_id", "part", "no", "codes")).withColumnsRenamed({"conv_id": "_conv", "part": "_part", "no": "_no"})
    ddl, kind = _arrow(turns, PIECE + ", at bigint")

    def mended(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                yield row | mend(row["codes"], row["roles"], row["texts"], tuple(row["end"]), row["state"], row["last"]) | {"codes": b""}

    same = split["conv_id"].eqNullSafe(settled["_conv"]) & (split["part"] == settled["_part"]) & (split["no"] == settled["_no"])
    joined = split.join(settled, same).drop("_conv", "_part", "_no")
    rest = joined.mapInArrow(lambda batches: _packed(mended(batches), kind), ddl)
    return found.where("whole").withColumn("at", F.lit(0).cast("bigint")).unionByName(rest).drop("part", "no", "codes")


def repaired_turns(pieces: DataFrame) -> DataFrame:
    """The turns of mended conversations, one row each: conv_id, at, turn_no (from 0 in each piece), role and text."""
    return pieces.select("conv_id", "at", F.posexplode(F.arrays_zip("roles", "texts")).alias("turn_no", "t")).select(
        "conv_id", "at", "turn_no", F.col("t.roles").alias("role"), F.col("t.texts").alias("text"))


def audit_repairs(pieces: DataFrame) -> DataFrame:
    """One row per mended conversation: gaps, faults, cost, audit, and a hash of its text.

    ``gaps`` counts turn numbers that are missing between the first and the last;
    the hash covers all turns as ``role:text`` lines. A conversation's pieces pass
    one after the other through a running hash, so memory holds one piece.
    """
    columns = f"gaps bigint, {', '.join(f'{c} bigint' for c in COUNTS)}, cost bigint, audit string, repaired_sha256 string"
    ddl, kind = _arrow(pieces, columns)
    lines = F.array_join(F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit(":"), text)), "\n")
    whole = pieces.where("whole").select(
        "conv_id", F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns"), F.lit(0)).alias("gaps"),
        *COUNTS, "cost", "audit", F.sha2(lines, 256).alias("repaired_sha256"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, last = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["at"] == 0:
                    if conversation:
                        out.append(finished(conversation))
                    conversation, last = {**row, "audit": [], "hash": hashlib.sha256(), "any": False}, None
                else:
                    for name in (*COUNTS, "cost", "turns"):
                        conversation[name] += row[name]
                    conversation["illegal"] += last["last_initial"] + row["first_initial"] not in ("su", "ua", "au")
                    if row["first_turn"] is not None:
                        if conversation["first_turn"] is None:
                            conversation["first_turn"] = row["first_turn"]
                        conversation["turns"] -= row["first_turn"] == conversation["last_turn"]
                        conversation["last_turn"] = row["last_turn"]
                conversation["audit"].append(row["audit"])
                for role, text in zip(row["roles"], row["texts"]):
                    conversation["hash"].update(f"{chr(10) if conversation['any'] else ''}{role}:{text}".encode())
                    conversation["any"] = True
                last = row
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=kind)
        if conversation:
            yield pa.RecordBatch.from_pylist([finished(conversation)], schema=kind)

    def finished(c: dict) -> dict:
        gaps = 0 if c["first_turn"] is None else c["last_turn"] - c["first_turn"] + 1 - c["turns"]
        return {"conv_id": c["conv_id"], "gaps": gaps, **{name: c[name] for name in (*COUNTS, "cost")},
                "audit": "".join(c["audit"]), "repaired_sha256": c["hash"].hexdigest()}

    split = pieces.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "at")
    return whole.unionByName(split.mapInArrow(joined, ddl))
