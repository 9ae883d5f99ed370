"""Find credentials in texts with one minimised automaton for all rules.

Every rule is a lead (a regular expression for what announces a secret) and a
run of value characters.  The leads, each followed by the first value
characters, are compiled together: subset construction gives one deterministic
automaton, minimisation merges its equal states, and its transition array is
walked once per text, byte by byte.  Where the automaton says that a rule's
value has begun, the lead is traced back to its start and the value followed
to its end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from margenta.llm.common import read_table, texts


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``lead`` followed by a run of at least ``least`` characters of the class ``value``.

    Patterns know literals, escapes, classes, groups, alternatives and the
    repetitions ``? * + {n}``, over ASCII.  Shorter runs use up their text but are not secrets.
    A lead neither contains another match of itself nor ends with a value character
    that it could do without.  Every lead is tried in either letter case if ``any_case``.
    """

    kind: str
    lead: str
    value: str
    least: int
    any_case: bool = False


#: Kinds counted on their own, in the order that breaks ties between spans.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 8, True),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32),
)
#: Tokens of well-known services, and private keys.
MORE_RULES = (
    Rule("code_host", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("chat", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("cloud_key", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ", r"[A-Za-z0-9_.-]", 20),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", r"[A-Za-z0-9+/=\x0A\x0D]", 64),
)
RULES = BASE_RULES + MORE_RULES


class _Pattern:
    """A parsed pattern: nested tuples ("set", bytes), ("all", parts), ("any", parts), ("times", part, low, high)."""

    def __init__(self, pattern: str, any_case: bool = False):
        self.left, self.any_case = re.findall(r"\\x[0-9A-F]{2}|\\.|\{\d+\}|.", pattern, re.DOTALL), any_case
        self.tree = self.alternatives()
        if self.left:
            raise ValueError(f"unexpected {self.left[0]!r} in {pattern!r}")

    def alternatives(self) -> tuple:
        found = [self.sequence()]
        while self.left[:1] == ["|"]:
            self.left.pop(0)
            found.append(self.sequence())
        return ("any", found)

    def sequence(self) -> tuple:
        parts = []
        while self.left and self.left[0] not in "|)":
            part = self.atom()
            while self.left and (self.left[0] in "?*+" or re.fullmatch(r"\{\d+\}", self.left[0])):
                sign = self.left.pop(0)
                low, high = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(sign) or (int(sign[1:-1]),) * 2
                part = ("times", part, low, high)
            parts.append(part)
        return ("all", parts)

    def atom(self) -> tuple:
        sign = self.left.pop(0)
        if sign == "(":
            inner = self.alternatives()
            self.left.pop(0)
            return inner
        if sign != "[":
            return ("set", self.cases({self.code(sign)}))
        members: set[int] = set()
        while (sign := self.left.pop(0)) != "]":
            first = last = self.code(sign)
            if self.left[0] == "-" and self.left[1] != "]":
                self.left.pop(0)
                last = self.code(self.left.pop(0))
            members.update(range(first, last + 1))
        return ("set", self.cases(members))

    @staticmethod
    def code(sign: str) -> int:
        return int(sign[2:], 16) if len(sign) == 4 else ord(sign[-1])

    def cases(self, members: set[int]) -> frozenset[int]:
        letters = {c for c in members if chr(c).isalpha()} if self.any_case else set()
        return frozenset(members | {c ^ 32 for c in letters})


class _States:
    """States of a nondeterministic automaton: for each, moves on byte sets and free moves."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def new(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, tree: tuple, start: int, backwards: bool = False) -> int:
        """Add the states of ``tree`` from ``start`` on; the state it ends in."""
        kind, what = tree[:2]
        if kind == "set":
            end = self.new()
            self.moves[start].append((what, end))
            return end
        if kind == "all":
            for part in reversed(what) if backwards else what:
                start = self.add(part, start, backwards)
            return start
        end = self.new()
        if kind == "any":
            for part in what:
                self.free[self.add(part, start, backwards)].append(end)
            return end
        low, high = tree[2:]
        for _ in range(low):
            start = self.add(what, start, backwards)
        self.free[start].append(end)
        if high is None:
            loop = self.new()
            self.free[start].append(loop)
            self.free[self.add(what, loop, backwards)] += [loop, end]
        else:
            for _ in range(high - low):
                start = self.add(what, start, backwards)
                self.free[start].append(end)
        return end

    def closed(self, states: set[int]) -> frozenset[int]:
        todo, found = list(states), set(states)
        while todo:
            for t in self.free[todo.pop()]:
                if t not in found:
                    found.add(t)
                    todo.append(t)
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """Byte classes, one flat transition array, and what the states from ``marked`` on accept.

    A state is the offset of its row in ``steps``: the next state is ``steps[state + classes[byte]]``.
    """

    classes: bytes
    width: int
    steps: list[int]
    start: int
    marked: int
    accepts: dict[int, tuple[int, ...]]


def compile_patterns(trees: list[tuple], anywhere: bool, backwards: bool = False) -> Automaton:
    """One minimal automaton that tells which of the patterns end at a byte.

    With ``anywhere`` a pattern may begin at any byte, else only at the first.
    """
    states = _States()
    first = states.new()
    ends = {states.add(tree, first, backwards): i for i, tree in enumerate(trees)}
    sets = list({s for moves in states.moves for s, _ in moves})
    signs = [tuple(b in s for s in sets) for b in range(256)]
    kinds = {sign: i for i, sign in enumerate(dict.fromkeys(signs))}
    classes = bytes(kinds[sign] for sign in signs)
    examples = [classes.index(i) for i in range(len(kinds))]

    begin = states.closed({first})
    known, table = {begin: 0}, []
    for subset in (queue := [begin]):
        row = []
        for byte in examples:
            after = {t for state in subset for s, t in states.moves[state] if byte in s}
            target = states.closed(after | ({first} if anywhere else set()))
            if target not in known:
                known[target] = len(known)
                queue.append(target)
            row.append(known[target])
        table.append(row)

    steps = np.array(table)
    accepts = [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in queue]
    # Accepting states get the highest numbers, so that one comparison finds them.
    order = {a: i for i, a in enumerate(sorted(set(accepts)))}
    groups = np.array([order[a] for a in accepts])
    while True:
        _, finer = np.unique(np.column_stack([groups, groups[steps]]), axis=0, return_inverse=True)
        if finer.max() == groups.max():
            break
        groups = finer
    width, count = len(kinds), groups.max() + 1
    merged = np.zeros((count, width), int)
    merged[groups] = groups[steps] * width
    taken = {int(g) * width: accepts[i] for i, g in enumerate(groups) if accepts[i]}
    return Automaton(classes, width, merged.ravel().tolist(), int(groups[0]) * width, min(taken, default=count * width), taken)


def dead_state(machine: Automaton) -> int:
    """The state that no byte leads out of and that accepts nothing; -1 without one."""
    rows = range(0, len(machine.steps), machine.width)
    stuck = (r for r in rows if r not in machine.accepts and set(machine.steps[r : r + machine.width]) == {r})
    return next(stuck, -1)


class Scanner:
    """Compiled rules."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        leads = [_Pattern(r.lead, r.any_case).tree for r in rules]
        values = [_Pattern(r.value).tree for r in rules]
        # A rule without a lead is announced by its full least run, not by every value character.
        self.runs = [1 if r.lead else r.least for r in rules]
        begun = [("all", [lead, ("times", value, n, n)]) for lead, value, n in zip(leads, values, self.runs)]
        self.forward = compile_patterns(begun, anywhere=True)
        self.back = [compile_patterns([lead], anywhere=False, backwards=True) for lead in leads]
        self.dead = [dead_state(machine) for machine in self.back]
        self.beyond = [re.compile(b"(?!%s)" % r.value.encode(), re.DOTALL) for r in rules]

    def matches(self, data: bytes) -> list[tuple[int, int, int]]:
        """Spans (rule, start, end) of a text's secrets in bytes; those of one rule do not overlap."""
        found: list[tuple[int, int, int]] = []
        used = [0] * len(self.rules)
        machine = self.forward
        steps, marked, state = machine.steps, machine.marked, machine.start
        for at, kind in enumerate(data.translate(machine.classes)):
            state = steps[state + kind]
            if state >= marked:
                for i in machine.accepts[state]:
                    value = at + 1 - self.runs[i]
                    if value < used[i] or (start := self.lead_start(data, i, value, used[i])) is None:
                        continue
                    used[i] = self.beyond[i].search(data, at + 1).start()
                    if used[i] - value >= self.rules[i].least:
                        found.append((i, start, used[i]))
        return found

    def lead_start(self, data: bytes, rule: int, end: int, floor: int) -> int | None:
        """The first byte, from ``floor`` on, of the longest lead that ends at ``end``."""
        if not self.rules[rule].lead:
            return end
        machine, best = self.back[rule], None
        state, dead = machine.start, self.dead[rule]
        for at in range(end - 1, floor - 1, -1):
            state = machine.steps[state + machine.classes[data[at]]]
            if state in machine.accepts:
                best = at
            elif state == dead:
                break
        return best


def secret_spans(text: str, scanner: Scanner) -> list[tuple[str, int, int]]:
    """Secrets of a text as (kind, start, end) in code points, by start and then by the rules' order."""
    data = text.encode()
    found = sorted(scanner.matches(data), key=lambda m: (m[1], m[0]))
    if len(data) == len(text):
        return [(scanner.rules[i].kind, start, end) for i, start, end in found]
    points = {at: 0 for _, start, end in found for at in (start, end)}
    before = count = 0
    for at in sorted(points):
        count += len(data[before:at].decode())
        points[at], before = count, at
    return [(scanner.rules[i].kind, points[start], points[end]) for i, start, end in found]


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_documents(documents: DataFrame) -> DataFrame:
    """Per document row: counts of the base kinds, a digest of their spans, and all spans as text.

    A null text counts as empty and has no spans; null and repeated doc_ids
    give a row each.
    """
    base, scanner = [r.kind for r in BASE_RULES], Scanner(RULES)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in texts(batch):
                spans = secret_spans(text, scanner)
                own = [s for s in spans if s[0] in base]
                counts = [sum(s[0] == k for s in own) for k in base]
                rows.append((*counts, sha256(joined(own).encode()).hexdigest(), joined(spans)))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns, types)],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def redacted(text: str, scanner: Scanner) -> str:
    """The text with every secret replaced by its kind in brackets; overlapping secrets become one."""
    parts, done = [], 0
    spans = secret_spans(text, scanner)
    while spans:
        kind, start, end = spans.pop(0)
        while spans and spans[0][1] < end:
            end = max(end, spans.pop(0)[2])
        parts += [text[done:start], f"[{kind}]"]
        done = end
    return "".join(parts) + text[done:]


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents, all rows and columns, with secrets replaced and ``n_chars``, where present, counted anew."""
    schema, scanner = documents.schema, Scanner(RULES)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 512) for whole in batches for at in range(0, whole.num_rows, 512)):
            old = batch.column("text").to_pylist()
            clean = [None if t is None else redacted(t, scanner) for t in old]
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array(clean, batch.schema.field("text").type)
            if "n_chars" in columns:
                counts = [n if a == b else len(a) for a, b, n in zip(clean, old, batch.column("n_chars").to_pylist())]
                columns["n_chars"] = pa.array(counts, batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)

    return documents.mapInArrow(redact, schema)


def scan_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every whole text for secrets."""
    return scan_documents(read_table(spark, folder, "documents"))
