"""Secret scans with one deterministic automaton for all rules.

The rules' regular expressions are compiled together: to a nondeterministic
automaton over bytes, by subset construction to a deterministic one, and then
minimised into a transition array.  A text is read once, byte by byte, for
all rules; where some rule ends, the stretch around that place is looked at
again for the exact spans.

A rule matches leftmost, longest and without overlap, as a regular-expression
search does, and a match shorter than the rule asks for is dropped after it
has used up its text.  Null and empty texts have no spans.
"""

from __future__ import annotations

import re._constants as op
import re._parser as regex_parser
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from operator import length_hint

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feedworks.llm.batches import append_column, free_name
from feedworks.sources import tables


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how many characters must follow the
    first place where the pattern could have ended, that character included."""

    kind: str
    pattern: str
    tail: int = 1


# Assignments of 12 or more characters, access keys of 18 or more and
# hexadecimal runs of 16 or more, then well-known formats of issued credentials.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 12),
    Rule("access", r"AKIA[A-Z0-9]+", 14),
    Rule("hex", r"[0-9a-f]+", 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 36),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]+", 10),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("map_service", r"AIza[A-Za-z0-9_-]+", 35),
)
BASE_KINDS = ("assign", "access", "hex")
FAR = 64

SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
_ARROW_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


class _Graph:
    """A nondeterministic automaton: ``moves[state]`` lists (bytes, next), ``free[state]`` empty moves."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.free) - 1

    def add(self, parsed, start: int, any_case: bool = False) -> int:
        """Appends a parsed pattern at ``start`` and returns the state where it ends."""
        for kind, value in parsed:
            if kind in (op.LITERAL, op.IN):
                end = self.state()
                self.moves[start].append((self._bytes(kind, value, any_case), end))
            elif kind is op.SUBPATTERN:
                end = self.add(value[3], start, any_case or bool(value[1] & 2))
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, start, any_case)].append(end)
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                end = start
                for _ in range(least):
                    end = self.add(body, end, any_case)
                if most == op.MAXREPEAT:
                    loop = self.state()
                    self.free[end].append(loop)
                    self.free[self.add(body, loop, any_case)].append(loop)
                    end = loop
                else:
                    after = self.state()
                    for _ in range(most - least):
                        self.free[end].append(after)
                        end = self.add(body, end, any_case)
                    self.free[end].append(after)
                    end = after
            else:
                raise ValueError(f"a rule cannot use {kind}")
            start = end
        return start

    @staticmethod
    def _bytes(kind, value, any_case: bool) -> frozenset[int]:
        found: set[int] = set()
        for what, x in [(kind, value)] if kind is op.LITERAL else value:
            if what not in (op.LITERAL, op.RANGE):
                raise ValueError(f"a rule's character class cannot use {what}")
            found |= {x} if what is op.LITERAL else set(range(x[0], x[1] + 1))
        if max(found) > 127:
            raise ValueError("rules describe ASCII text")
        if any_case:
            found |= {ord(case(chr(b))) for b in found for case in (str.lower, str.upper)}
        return frozenset(found)

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            new = set(self.free[todo.pop()]) - seen
            seen |= new
            todo += new
        return frozenset(seen)


def _deterministic(graph: _Graph, start: int, ends: dict[int, int], restart: bool) -> tuple[np.ndarray, np.ndarray]:
    """Subset construction: transitions by (state, byte) and the bit set of rules each state ends.

    With ``restart`` every byte may begin a match, state 0 is the start, and a
    state that ends a rule leads nowhere, as reading stops there.  Otherwise
    state 0 is the dead state and 1 the start.  Subsets are bit sets, and bytes
    that no pattern tells apart are worked out together.
    """

    def bits(states: frozenset[int]) -> int:
        return sum(1 << s for s in states)

    moves = [(1 << s, allowed, bits(graph.closure({to}))) for s, own in enumerate(graph.moves) for allowed, to in own]
    alike: dict[tuple[int, ...], list[int]] = {}
    for byte in range(256):
        alike.setdefault(tuple(i for i, move in enumerate(moves) if byte in move[1]), []).append(byte)
    kinds = [([(moves[i][0], moves[i][2]) for i in usable], members) for usable, members in alike.items()]
    first = bits(graph.closure({start}))
    known = {first: 0} if restart else {0: 0, first: 1}
    todo, rows, done = list(known), [], bits(frozenset(ends))
    for subset in todo:
        row = np.zeros(256, dtype=np.int64)
        for usable, members in [] if restart and subset & done else kinds:
            reached = first if restart else 0
            for state, after in usable:
                if subset & state:
                    reached |= after
            if reached not in known:
                known[reached] = len(known)
                todo.append(reached)
            row[members] = known[reached]
        rows.append(row)
    accepts = [sum({mark for state, mark in ends.items() if subset >> state & 1}) for subset in todo]
    return np.array(rows), np.array(accepts, dtype=np.int64)


def _minimal(moves: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges states that no text can tell apart; the first states keep their order."""
    group, groups = np.unique(accepts, return_inverse=True)[1], 0
    while groups != (groups := int(group.max()) + 1):
        rows: dict[bytes, int] = {}
        signs = np.column_stack([group, group[moves]])
        group = np.array([rows.setdefault(sign.tobytes(), len(rows)) for sign in signs])
    _, first = np.unique(group, return_index=True)
    order = np.argsort(np.argsort(first))
    keep = np.sort(first)
    return order[group][moves[keep]], accepts[keep]


class Scanner:
    """The compiled rules.  ``spans`` finds all secrets of a text."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        alone, marked = _Graph(), _Graph()
        start, open_ = alone.state(), marked.state()
        ends, marks = {}, {}
        for i, rule in enumerate(rules):
            parsed = list(regex_parser.parse(rule.pattern))
            ends[alone.add(parsed, start)] = 1 << i
            # A bare run of common characters ends almost everywhere, so the
            # reading pass waits until such a run is long enough.
            if len(parsed) == 1 and parsed[0][0] is op.MAX_REPEAT and parsed[0][1][:2] == (1, op.MAXREPEAT):
                parsed = [(op.MAX_REPEAT, (rule.tail, op.MAXREPEAT, parsed[0][1][2]))]
            marks[marked.add(parsed, open_)] = 1
        moves, accepts = _minimal(*_deterministic(alone, start, ends, restart=False))
        possible = accepts.copy()  # the rules that a state can still end
        while (more := possible | np.bitwise_or.reduce(possible[moves], axis=1)).tolist() != possible.tolist():
            possible = more
        self.moves, self.accepts, self.possible = moves.tolist(), accepts.tolist(), possible.tolist()
        self.used = frozenset(b for own in alone.moves for allowed, _ in own for b in allowed)
        moves, accepts = _minimal(*_deterministic(marked, open_, marks, restart=True))
        # States in which a rule ends come last, so one comparison finds them;
        # a state is stored as the place where its row of 256 moves begins.
        order = np.argsort(accepts > 0, kind="stable")
        moves = np.argsort(order)[moves[order]] * 256
        self.reading = moves.reshape(-1).tolist()
        self.ended = int((accepts == 0).sum()) * 256

    def _stretches(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Stretches in which a rule ends, bounded by bytes that occur in no rule."""
        reading, ended, stop, rest = self.reading, self.ended, 0, iter(data)
        while stop < len(data):
            state = 0
            for byte in rest:
                state = reading[state + byte]
                if state >= ended:
                    break
            else:
                return
            start = at = len(data) - length_hint(rest)
            while start > stop and data[start - 1] in self.used:
                start -= 1
            stop = next((i for i in range(at, len(data)) if data[i] not in self.used), len(data))
            next(islice(rest, stop - at, None), None)  # reads on behind the byte that ends the stretch
            yield start, stop

    def _exact(self, data: bytes, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
        """(start, rule, end) of the matches in a stretch, each rule leftmost, longest and without overlap.

        Attempts that read far note where they were in vain, so that later ones
        stop there and the time stays in proportion to the stretch.
        """
        moves, accepts, possible = self.moves, self.accepts, self.possible
        free = [start] * len(self.rules)
        in_vain: dict[tuple[int, int], int] = {}  # rules that end nowhere from a place and state on
        for at in range(start, stop):
            state, first, last = 1, {}, {}
            open_ = sum(1 << rule for rule, since in enumerate(free) if since <= at)
            way = []
            for i in range(at, stop):
                state = moves[state][data[i]]
                if not possible[state] & open_ & ~in_vain.get((i, state), 0):
                    break
                way.append(state)
                if accepts[state] & open_:
                    for rule in range(len(free)):
                        if (accepts[state] & open_) >> rule & 1:
                            first.setdefault(rule, i)
                            last[rule] = i + 1
            if len(way) > FAR:
                later = 0
                for i, state in zip(range(at + len(way) - 1, at, -1), reversed(way), strict=False):
                    later |= accepts[state]
                    in_vain[i, state] = in_vain.get((i, state), 0) | open_ & ~later
            for rule, end in last.items():
                free[rule] = end
                if end - first[rule] >= self.rules[rule].tail:
                    yield at, rule, end

    def spans(self, text: str | None) -> list[tuple[int, str, int]]:
        """(start, kind, end) in code points, by start and then in the order of the rules."""
        data = (text or "").encode()
        found = sorted(m for s, e in self._stretches(data) for m in self._exact(data, s, e))
        edges = sorted({0, *(x for s, _, e in found for x in (s, e))})
        place, points = {0: 0}, 0
        for a, b in pairwise(edges):
            points += len(data[a:b].decode())
            place[b] = points
        return [(place[s], self.rules[rule].kind, place[e]) for s, rule, e in found]


def with_secrets(
    docs: DataFrame, column: str = "secrets", keep: list[str] | None = None, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``docs`` with an array of the secrets in each text: kind, start and end in code points."""
    compiled = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    def scan(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        spans: Callable = compiled.value.spans
        for batch in texts:
            rows = [[{"kind": k, "start": s, "end": e} for s, k, e in spans(t.as_py())] for t in batch.column(0)]
            yield pa.array(rows, pa.list_(_ARROW_SPAN))

    return append_column(docs, StructField(column, ArrayType(SPAN)), scan, keep=keep)


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents, in their own columns, with every secret replaced; overlapping ones share a mask."""
    column = free_name(docs, "secrets")
    span = F.array_sort(F.transform(column, lambda x: F.struct(x.start.alias("start"), x.end.alias("end"))))
    begin = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(a: Column, x: Column) -> Column:
        clear = F.substring(F.col("text"), (a.at + 1).cast("int"), (x.start - a.at).cast("int"))
        more = F.when(x.start >= a.at, F.concat(a.done, clear, F.lit(mask))).otherwise(a.done)
        return F.struct(more.alias("done"), F.greatest(a.at, x.end).alias("at"))

    masked = F.aggregate(
        span, begin, step, lambda a: F.concat(a.done, F.substring(F.col("text"), (a.at + 1).cast("int"), F.length("text")))
    )
    text = F.when(F.size(column) > 0, masked).otherwise(F.col("text"))
    return with_secrets(docs, column, rules=rules).withColumn("text", text).drop(column)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: secrets of each base kind, the digest of their spans, and all spans."""
    found = with_secrets(docs.select("doc_id", "text"), keep=["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(kind) for kind in BASE_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def run_secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials that documents give away."""
    return secret_report(tables.load(spark, tables_dir, "documents"))
