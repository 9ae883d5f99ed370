"""Repair the order of roles in conversations by the cheapest edits, long conversations chunk by chunk.

A repaired conversation is empty, or an optional system turn followed by
alternating user and assistant turns that end with the assistant.  The
cheapest edits come from a Viterbi search backwards over the turns: for each of
four states of the role pattern, the cost of finishing from there.

A conversation cut into chunks is searched in parallel.  Each chunk starts from
a guess of the costs behind its end.  Costs that differ by a constant lead to the
same edits, so chunks are only run again for cost vectors that turned up
elsewhere and differ by more, until none is new.  Stitching the chunks' results gives
the true costs behind each chunk, and these lead the edits from the first turn on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from margenta.llm.common import stored

#: A longer conversation is cut into chunks of so many turns, or so many characters.
CHUNK_TURNS = 1 << 16
CHUNK_CHARACTERS = 1 << 23

DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
#: Characters that words do not hold: space and tab to carriage return.
_SPACE = " \t\n\v\f\r"
#: States: nothing yet, after the system's turn, after the user's, after the assistant's.  Roles that each admits.
_ADMITS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The state after a turn inserted or given its role by an edit, and that role.
_NEXT = (2, 2, 3, 2)
_ROLE = {2: "user", 3: "assistant"}
_FINAL = (0, 3)
Costs = tuple[int, int, int, int]
#: Costs of finishing after the last turn.
_END: Costs = (0, 4, 2, 0)


class RoleEdits:
    """Costs and choices of edits, remembered by a turn's letter and the costs behind it.

    Letters: ``b`` blank and ``d`` duplicate turns, which must go; else the
    role's initial (``o`` for roles other than the three), upper case if truncated.
    """

    def __init__(self) -> None:
        self.costs: dict[tuple[str, Costs], tuple[Costs, int]] = {}
        self.choices: dict[tuple[str, Costs, int], tuple[str, int]] = {}

    def _keep_or_rerole(self, letter: str, behind: Costs, state: int) -> Iterator[tuple[str, int, int]]:
        """Edits that leave the turn in place: initial, cost until the end, next state."""
        if letter in "bd":
            return
        extra, kept = TRUNCATED * letter.isupper(), _ADMITS[state].get(letter.lower())
        if kept:
            yield "K", extra + behind[kept], kept
        yield "R", REROLE + extra + behind[_NEXT[state]], _NEXT[state]

    def before(self, letter: str, behind: Costs) -> tuple[Costs, int]:
        """Costs of finishing from before a turn, less a constant, and that constant."""
        if (letter, behind) not in self.costs:
            bare = [min([DELETE + behind[s], *(c for _, c, _ in self._keep_or_rerole(letter, behind, s))]) for s in range(4)]
            user, assistant = min(bare[2], INSERT + bare[3]), min(bare[3], INSERT + bare[2])
            full = (min(bare[0], INSERT + user), min(bare[1], INSERT + user), user, assistant)
            least = min(full)
            self.costs[letter, behind] = tuple(c - least for c in full), least
        return self.costs[letter, behind]

    def edits(self, letter: str, behind: Costs, state: int) -> tuple[str, int]:
        """The cheapest edits up to and with a turn, the least initials of them, and the state after."""
        if (letter, behind, state) not in self.choices:
            costs, least = self.before(letter, behind)
            initials, at = "", state
            while True:
                left = costs[at] + least
                if DELETE + behind[at] == left:
                    initials += "D"
                elif INSERT + costs[_NEXT[at]] + least == left:
                    initials, at = initials + "I", _NEXT[at]
                    continue
                else:
                    edit, _, at = next(e for e in self._keep_or_rerole(letter, behind, at) if e[1] == left)
                    initials += edit
                break
            self.choices[letter, behind, state] = initials, at
        return self.choices[letter, behind, state]

    def all_costs(self, letters: str, end: Costs) -> tuple[list[Costs], int]:
        """Costs behind each turn and, last, before the first, less constants; the sum of these constants."""
        behind, total = [end], 0
        for letter in reversed(letters):
            costs, least = self.before(letter, behind[-1])
            behind.append(costs)
            total += least
        return [*behind[-2::-1], behind[-1]], total

    def run(self, letters: str, end: Costs) -> tuple[Costs, int, list[int]]:
        """Costs before a chunk, their constant, and for each state before the chunk the one after it."""
        behind, total = self.all_costs(letters, end)
        states = range(4)
        after = {s: s for s in states}
        for letter, costs in zip(letters, behind):
            now = {s: self.edits(letter, costs, s)[1] for s in set(after.values())}
            after = {s: now[t] for s, t in after.items()}
        return behind[-1], total, [after[s] for s in states]

    def repair(self, letters: str, turns: Iterable[tuple[str, str]], end: Costs, state: int, last: bool) -> tuple[str, list[str]]:
        """Initials of a chunk's edits and the repaired turns as ``role:text``."""
        audit, lines = [], []
        for letter, (role, text), costs in zip(letters, turns, self.all_costs(letters, end)[0]):
            initials, after = self.edits(letter, costs, state)
            audit.append(initials)
            for _ in range(len(initials) - 1):
                state = _NEXT[state]
                lines.append(_ROLE[state] + ":")
            if initials[-1] != "D":
                lines.append(f"{role if initials[-1] == 'K' else _ROLE[after]}:{text}")
            state = after
        while last and state not in _FINAL:
            state = _NEXT[state]
            audit.append("I")
            lines.append(_ROLE[state] + ":")
        return "".join(audit), lines


def fault_letters(turns: Iterable[tuple[str, str]], first_seen: Iterable[bool]) -> str:
    """A letter per turn (role, text), as RoleEdits reads them."""
    letters = []
    for (role, text), new in zip(turns, first_seen):
        end = text.rstrip(_SPACE)[-1:]
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters.append("b" if not end else "d" if not new else initial if end in ".!?" else initial.upper())
    return "".join(letters)


def counts(letters: str) -> dict[str, int]:
    return {"blank": letters.count("b"), "duplicate": letters.count("d"), "truncated": sum(map(str.isupper, letters))}


def illegal_pairs(roles: list[str]) -> int:
    """Neighbouring turns whose roles' initials are none of su, ua and au."""
    return sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def _gaps(turns: list[int]) -> int:
    return turns[-1] - turns[0] + 1 - len(set(turns)) if turns else 0


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_COUNT_TYPES = ", ".join(f"{c} long" for c in _COUNTS)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns with a ``place`` that sorts them by conversation and turn, dealt out in stretches of that order.

    A stretch may begin or end inside a conversation, so no task gets a whole
    one that is large.  Turns of equal number are ordered by role and text.
    """
    blank = F.lit(" ")
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", blank).alias("role"),
        F.coalesce("text", blank).alias("text"),
    )
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", F.left("text", F.lit(64)), F.md5("text")]
    return (
        rows.repartitionByRange(*order, F.monotonically_increasing_id())
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
    )


def _chunks(batches: Iterator[pa.RecordBatch], most_turns: int) -> Iterator[list[tuple]]:
    """Stretches of turns of one conversation: (conv_id, turn, role, text, place) each."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "place"))):
            if rows and (row[0] != rows[0][0] or len(rows) == most_turns or size > CHUNK_CHARACTERS):
                yield rows
                rows, size = [], 0
            rows.append(row)
            size += len(row[3])
    if rows:
        yield rows


def _repaired(edits: RoleEdits, rows: list[tuple]) -> dict:
    """The result of a whole conversation."""
    turns, seen = [r[2:4] for r in rows], set()
    letters = fault_letters(turns, [not (t in seen or seen.add(t)) for t in turns])
    costs, total = edits.all_costs(letters, _END)
    audit, lines = edits.repair(letters, turns, _END, 0, True)
    numbers = [r[1] for r in rows if r[1] is not None]
    return counts(letters) | {
        "conv_id": rows[0][0],
        "gaps": numbers[-1] - numbers[0] + 1 - len(set(numbers)) if numbers else 0,
        "illegal": illegal_pairs([r[2] for r in rows]),
        "cost": costs[-1][0] + total,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def repair_or_cut(turns: DataFrame, most_turns: int) -> DataFrame:
    """Results of conversations that a task holds whole, and chunks (with a ``place``) of those that may go on elsewhere."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    chunk = "place long, turns array<long>, roles array<string>, texts array<string>"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, done, before, rows = RoleEdits(), [], None, None
        for following in chain(_chunks(batches, most_turns), [None]):
            if rows:
                whole = before and following and before[0][0] != rows[0][0] != following[0][0]
                if whole:
                    done.append(_repaired(edits, rows))
                else:
                    _, numbers, roles, texts, places = zip(*rows)
                    done.append({"conv_id": rows[0][0], "place": places[0], "turns": numbers, "roles": roles, "texts": texts})
                if not whole or len(done) == 4096:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done = []
            before, rows = rows, following
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    ddl = f"conv_id {kind}, {_COUNT_TYPES}, audit string, repaired_sha256 string, {chunk}"
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return ordered_turns(turns).mapInArrow(repair, ddl)


def lettered_chunks(chunks: DataFrame) -> DataFrame:
    """What the search needs of every chunk: its letters, counts, and the turn numbers and roles at its edges."""
    turn = F.posexplode(F.arrays_zip("roles", "texts")).alias("at", "turn")
    firsts = (
        chunks.select("conv_id", "place", turn)
        .groupBy("conv_id", "turn.roles", F.md5("turn.texts"))
        .agg(F.min(F.struct("place", "at")).alias("first"))
        .groupBy("first.place")
        .agg(F.collect_list("first.at").alias("firsts"))
    )
    kind = chunks.schema["conv_id"].dataType.simpleString()
    ddl = f"conv_id {kind}, place long, letters string, numbers array<long>, {_COUNT_TYPES}, first_role string, last_role string"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (row,) = batch.slice(at, 1).to_pylist()
                new = set(row["firsts"] or ())
                letters = fault_letters(zip(row["roles"], row["texts"]), [i in new for i in range(len(row["roles"]))])
                numbers = [n for n in row["turns"] if n is not None]
                found = {
                    "conv_id": row["conv_id"],
                    "place": row["place"],
                    "letters": letters,
                    "numbers": [numbers[0], numbers[-1], len(set(numbers))] if numbers else [],
                    "illegal": illegal_pairs(row["roles"]),
                    "first_role": row["roles"][0],
                    "last_role": row["roles"][-1],
                }
                yield pa.RecordBatch.from_pylist([found | counts(letters)], schema)

    return chunks.join(firsts, "place", "left").select("conv_id", "place", "turns", "roles", "texts", "firsts").mapInArrow(describe, ddl)


def chunk_runs(chunks: DataFrame) -> DataFrame:
    """Each chunk's search from every cost vector that may stand behind it: place, behind, before, total, after.

    The first pass guesses that each chunk is the last.  Every further one runs the
    chunks from vectors that were new before any chunk.  There are a few dozen
    vectors in all once constants are taken off, so the passes end.
    """

    def run_from(guesses: list[Costs]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            edits = RoleEdits()
            for batch in batches:
                for place, letters in zip(batch.column("place").to_pylist(), batch.column("letters").to_pylist()):
                    found = [(place, g, *edits.run(letters, g)) for g in guesses]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), names=["place", "behind", "before", "total", "after"])

        return chunks.select("place", "letters").mapInArrow(
            run, "place long, behind array<long>, before array<long>, total long, after array<long>"
        )

    known, new, runs = set(), [_END], []
    while new:
        runs.append(stored(run_from(new), "chunk_runs"))
        known.update(new)
        new = sorted({tuple(r.before) for r in runs[-1].select("before").distinct().collect()} - known)
    return reduce(DataFrame.union, runs)


def _stitch(table: pa.Table) -> pa.Table:
    """True costs behind every chunk of a conversation, the state before it, and the conversation's counts."""
    rows = sorted(table.to_pylist(), key=lambda r: r["place"])
    behind, total, chosen = list(_END), 0, []
    for _, same in groupby(reversed(rows), key=lambda r: r["place"]):
        run = next(r for r in same if r["behind"] == behind)
        chosen.append(run)
        behind, total = run["before"], total + run["total"]
    chosen.reverse()
    sums = {c: sum(r[c] for r in chosen) for c in ("blank", "duplicate", "truncated", "illegal")}
    sums["illegal"] += sum(illegal_pairs([a["last_role"], b["first_role"]]) for a, b in zip(chosen, chosen[1:]))
    numbers = [r["numbers"] for r in chosen if r["numbers"]]
    different = sum(n for _, _, n in numbers) - sum(a[1] == b[0] for a, b in zip(numbers, numbers[1:]))
    sums["gaps"] = numbers[-1][1] - numbers[0][0] + 1 - different if numbers else 0
    sums["cost"] = behind[0] + total
    state, out = 0, []
    for run in chosen:
        out.append({"place": run["place"], "behind": run["behind"], "state": state, "last": run is chosen[-1]} | sums)
        state = run["after"][state]
    types = [("place", pa.int64()), ("behind", pa.list_(pa.int64())), ("state", pa.int64()), ("last", pa.bool_())]
    return pa.Table.from_pylist(out, pa.schema(types + [(c, pa.int64()) for c in _COUNTS]))


def _repair_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits = RoleEdits()
    for batch in batches:
        for at in range(batch.num_rows):
            part = batch.slice(at, 1)
            (row,) = part.select(["letters", "roles", "texts", "behind", "state", "last"]).to_pylist()
            turns = zip(row["roles"], row["texts"])
            audit, lines = edits.repair(row["letters"], turns, tuple(row["behind"]), row["state"], row["last"])
            repaired = "\n".join(lines).encode() if lines else None
            kept = [part.column(c) for c in ("conv_id", "place", *_COUNTS)]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array([audit]), pa.array([repaired], pa.binary())],
                names=["conv_id", "place", *_COUNTS, "audit", "repaired"],
            )


def _join_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its repaired chunks, which come in order; only its initials are kept in memory."""

    def finished() -> pa.RecordBatch:
        columns = [*last, pa.array(["".join(audit)]), pa.array([digest.hexdigest()])]
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", *_COUNTS, "audit", "repaired_sha256"])

    last = None
    for batch in batches:
        for at in range(batch.num_rows):
            part = batch.slice(at, 1)
            if last is None or last[0] != part.column("conv_id"):
                if last:
                    yield finished()
                audit, digest, empty = [], hashlib.sha256(), True
            last = [part.column(c) for c in ("conv_id", *_COUNTS)]
            audit.append(part.column("audit")[0].as_py())
            repaired = part.column("repaired")[0].as_py()
            if repaired is not None:
                digest.update(repaired if empty else b"\n" + repaired)
                empty = False
    if last:
        yield finished()


def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): faults, the cheapest repair, and its digest.

    Turns are taken in order of their number, those without one first.
    ``gaps`` counts missing numbers.  Each turn's first fault counts: ``blank``
    without a character but white space, ``duplicate`` with role and text of an earlier turn,
    ``truncated`` without a final full stop, exclamation or question mark.  ``illegal``
    counts neighbours whose roles may not follow each other.

    Edits are K to keep a turn, R to give it the user's or assistant's role
    (cost 2), D to delete it (3; blank and duplicate turns must go) and I to
    insert an empty turn (2); a truncated turn that stays costs 1.  ``audit``
    holds their initials, of equally cheap repairs the least in ASCII order.
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.

    A null role or text counts as one space.  Null conv_ids form a
    conversation.  Hashing a conversation reads its repaired text in order
    and so in one task, but as a stream.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    result = ["conv_id", *_COUNTS, "audit", "repaired_sha256"]
    found = stored(repair_or_cut(turns, chunk_turns), "conversations")
    chunks = found.where("place IS NOT NULL")
    letters = stored(lettered_chunks(chunks), "conversation_chunks")
    stitched = (
        letters.drop("letters", "gaps", "cost")
        .join(chunk_runs(letters), "place")
        .groupBy("conv_id")
        .applyInArrow(_stitch, f"place long, behind array<long>, state long, last boolean, {_COUNT_TYPES}")
    )
    joined = (
        chunks.select("conv_id", "place", "roles", "texts")
        .join(letters.select("place", "letters"), "place")
        .join(stitched, "place")
        .mapInArrow(_repair_chunks, f"conv_id {kind}, place long, {_COUNT_TYPES}, audit string, repaired binary")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(_join_chunks, f"conv_id {kind}, {_COUNT_TYPES}, audit string, repaired_sha256 string")
    )
    return found.where("place IS NULL").select(*result).union(joined.select(*result))
