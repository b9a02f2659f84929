"""Credentials in texts, found by one automaton that holds all rules."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.store import small_batches
from strata.llm.text import text_column


@dataclass(frozen=True)
class SecretRule:
    """pattern: a regex over bytes without look-around or back references.

    Of several matches that start at one place the longest counts.
    least: the group that ends the pattern (the whole match, if none does) is
    at least so long, or else the match is dropped. That group starts as late
    as what stands before it allows.
    rest: a regex, of any kind, for what belongs to the secret behind a match.
    """

    kind: str
    pattern: bytes
    least: int = 1
    rest: bytes | None = None


#: What stands between the lines of a key: white space, also escaped, and the marks of quotes and string literals.
_KEY_GAP = rb"""(?:[\s>"',]|\+(?=\s)|\\[nr])++"""
#: All up to the END line, or, if another such line or none follows, the key's header fields and lines of base64.
_KEY_BODY = (
    rb"(?:[^-]++|-{1,4}+(?!-))*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    rb"|(?:GAP(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):[^\r\n\\]*+)*+"
    rb"(?:(?:GAP[A-Za-z0-9+/=]{16,}+)++(?:GAP[A-Za-z0-9+/=]++(?=[\x20\t\"',]*+(?:[\r\n]|\\[nr]|\Z)))?)?"
).replace(b"GAP", _KEY_GAP)

RULES = (
    SecretRule(
        "assign",
        rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretRule("access", rb"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", rb"[0-9a-f]{16,}", 16),
    SecretRule("github", rb"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("slack", rb"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("google", rb"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----", rest=_KEY_BODY),
)


class _Nfa:
    """Thompson automaton: empty moves, and moves on sets of bytes."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.on: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.on.append(None)
        return len(self.free) - 1

    def step(self, at: int, chars: Iterable[int]) -> int:
        end = self.state()
        self.on[at] = (frozenset(chars), end)
        through = self.state()
        self.free[end].append(through)
        return through

    def add(self, at: int, parsed, fold: bool = False) -> int:
        """Append a parsed regex after state ``at``; returns the state behind it."""
        for op, value in parsed:
            if op is ops.LITERAL:
                at = self.step(at, _cases([value], fold))
            elif op is ops.NOT_LITERAL:
                at = self.step(at, set(range(256)) - _cases([value], fold))
            elif op is ops.ANY:
                at = self.step(at, set(range(256)) - {10})
            elif op is ops.IN:
                at = self.step(at, _members(value, fold))
            elif op is ops.SUBPATTERN:
                at = self.add(at, value[3], (fold or bool(value[1] & re.IGNORECASE)) and not value[2] & re.IGNORECASE)
            elif op is ops.BRANCH:
                end = self.state()
                for branch in value[1]:
                    first = self.state()
                    self.free[at].append(first)
                    self.free[self.add(first, branch, fold)].append(end)
                at = end
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT):
                at = self.repeat(at, *value, fold)
            else:
                raise ValueError(f"{op} is not supported in a secret rule")
        return at

    def repeat(self, at: int, low: int, high: int, part, fold: bool) -> int:
        for _ in range(low):
            at = self.add(at, part, fold)
        end = self.state()
        if high is ops.MAXREPEAT:
            loop = self.state()
            self.free[at] += [loop, end]
            self.free[self.add(loop, part, fold)] += [at]
            return end
        for _ in range(high - low):
            self.free[at].append(end)
            at = self.add(at, part, fold)
        self.free[at].append(end)
        return end

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        seen, todo = set(), list(states)
        while todo:
            if (at := todo.pop()) not in seen:
                seen.add(at)
                todo += self.free[at]
        return frozenset(seen)


def _cases(chars: Iterable[int], fold: bool) -> set[int]:
    text = bytes(chars)
    return {*text, *text.upper(), *text.lower()} if fold else {*text}


def _members(items, fold: bool) -> set[int]:
    chars: set[int] = set()
    for op, value in items:
        if op is ops.LITERAL:
            chars.add(value)
        elif op is ops.RANGE:
            chars.update(range(value[0], value[1] + 1))
        elif op is not ops.NEGATE:
            raise ValueError(f"{op} is not supported in a character set")
    chars = _cases(chars, fold)
    return set(range(256)) - chars if items[0][0] is ops.NEGATE else chars


Automaton = tuple[list[list[int]], list[frozenset[int]]]


def compile_rules(patterns: list, search: bool = True) -> Automaton:
    """One minimal deterministic automaton for all patterns at once, given as bytes or parsed.

    Returns each state's next state per byte, and the patterns of which a match
    ends in each state. State 0 is the start. With ``search`` a match may start
    at any byte, and state 0 also means that none is under way; without, all
    start at the first byte.
    """
    nfa = _Nfa()
    start = nfa.state()
    ends = {}
    for rule, pattern in enumerate(patterns):
        first = nfa.state()
        nfa.free[start].append(first)
        ends[nfa.add(first, parser.parse(pattern) if isinstance(pattern, bytes) else pattern)] = rule
    groups: dict[tuple, list[int]] = defaultdict(list)
    moves = [move for move in nfa.on if move]
    for byte in range(256):
        groups[tuple(byte in chars for chars, _ in moves)].append(byte)

    begin = nfa.closure([start])
    again = [start] if search else []
    numbers, todo, rows = {begin: 0}, [begin], []
    for states in todo:
        row = []
        for alike in groups.values():
            ahead = nfa.closure([*again, *(nfa.on[s][1] for s in states if nfa.on[s] and alike[0] in nfa.on[s][0])])
            if ahead not in numbers:
                numbers[ahead] = len(todo)
                todo.append(ahead)
            row.append(numbers[ahead])
        rows.append(row)
    accepts = [frozenset(ends[s] for s in states if s in ends) for states in todo]

    block = _numbered(accepts)
    while True:
        finer = _numbered([(block[i], *(block[j] for j in row)) for i, row in enumerate(rows)])
        if max(finer) == max(block):
            break
        block = finer
    table: list[list[int]] = [[0] * 256 for _ in range(max(block) + 1)]
    marks: list[frozenset[int]] = [frozenset()] * len(table)
    for i, row in enumerate(rows):
        marks[block[i]] = accepts[i]
        for alike, ahead in zip(groups.values(), row):
            for byte in alike:
                table[block[i]][byte] = block[ahead]
    return table, marks


def _numbered(values: list) -> list[int]:
    numbers: dict = {}
    return [numbers.setdefault(v, len(numbers)) for v in values]


def _before_group(pattern: bytes) -> list:
    """What stands before the group that ends the pattern; nothing, if no group does."""
    parsed = list(parser.parse(pattern))
    op, value = parsed[-1]
    return parsed[:-1] if op is ops.SUBPATTERN and value[0] is not None else []


def _linked(automaton: Automaton) -> list[list]:
    """Each state as the list of the states that follow it, with its accepted patterns behind the 256 bytes.

    A state behind the first that nothing leads out of and that accepts nothing is None.
    """
    table, marks = automaton
    ended = {i for i, row in enumerate(table) if i and not marks[i] and set(row) == {i}}
    states: list[list] = [[] for _ in table]
    for state, row, mark in zip(states, table, marks):
        state += [*(None if i in ended else states[i] for i in row), mark]
    return states


class SecretScanner:
    """Scans bytes with the transition arrays of all rules.

    combined: the automaton that searches for all rules at once.
    single: for each rule, the automaton of its pattern (0) and of what stands
    before the pattern's last group (1), from a given byte on.
    """

    def __init__(self, rules: tuple[SecretRule, ...], combined: Automaton, single: list[Automaton]) -> None:
        self.rules = rules
        self.rest = [re.compile(rule.rest or b"") for rule in rules]
        self.states = _linked(combined)
        self.single = [_linked(automaton)[0] for automaton in single]

    def spans(self, data: bytes) -> list[tuple[int, int, str]]:
        """Start, end and kind of all secrets, by start and then in the order of the rules."""
        state = self.states[0]
        for byte in data:
            state = state[byte]
            if state[256]:
                return self._located(data)
        return []

    def _located(self, data: bytes) -> list[tuple[int, int, str]]:
        """Rules accept somewhere: take each stretch between two visits of the start state.

        No match crosses such a visit, so the accepted rules' own automata read
        their exact spans off the stretch alone.
        """
        start = state = self.states[0]
        found, begin, accepted = [], 0, set()
        for at, byte in enumerate(data + b"\n", 1):
            state = state[byte] if at <= len(data) else start
            accepted |= state[256]
            if state is start:
                found += [hit for rule in accepted for hit in self._matches(rule, data, begin, at)]
                begin, accepted = at, set()
        return [(a, b, self.rules[rule].kind) for a, rule, b in sorted(found)]

    def _matches(self, rule: int, data: bytes, begin: int, end: int) -> Iterator[tuple[int, int, int]]:
        """The rule's leftmost matches that start from begin to end and do not overlap."""
        first, at = self.single[rule], begin
        while at < min(end, len(data)):
            state, place, group, stop = first, at, at, None
            while place < len(data) and (state := state[data[place]]):
                place += 1
                if 0 in state[256]:
                    stop = place
                if 1 in state[256]:
                    group = place
            if stop is None:
                at += 1
                continue
            if stop - group >= self.rules[rule].least:
                rest = self.rest[rule].match(data, stop)
                yield at, rule, rest.end() if rest else stop
            at = stop


def code_points_before(data: bytes, places: set[int]) -> dict[int, int]:
    """How many code points lie before each of these byte positions, counted in one pass."""
    counts, at, passed = {}, 0, 0
    for place in sorted(places):
        passed += len(data[at:place].decode())
        counts[place], at = passed, place
    return counts


def _scanner(rules: tuple[SecretRule, ...]) -> Callable[[], SecretScanner]:
    combined = compile_rules([rule.pattern for rule in rules])
    single = [compile_rules([rule.pattern, _before_group(rule.pattern)], search=False) for rule in rules]
    return lambda: SecretScanner(rules, combined, single)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``: kind, start and end (exclusive) of each secret, in code points.

    One row per input row; a null or empty text has no secrets. Matches of one
    rule do not overlap; those of different rules may. Other columns are ignored.
    """
    scanner = _scanner(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner().spans
        for batch in batches:
            out = []
            for text in text_column(batch, "text").cast(pa.binary()):
                data = text.as_py()
                spans = scan(data)
                place = code_points_before(data, {place for a, b, _ in spans for place in (a, b)})
                out.append([{"kind": kind, "start": place[a], "end": place[b]} for a, b, kind in spans])
            kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch({"doc_id": batch.column(0), "secrets": pa.array(out, type=kinds)})

    return small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>"
    )


def mask_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, mask: bytes = b"[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; overlapping ones by one. Nulls stay."""
    scanner = _scanner(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner().spans
        for batch in batches:
            column = batch.schema.get_field_index("text")
            out = []
            for text in batch.column(column).cast(pa.binary()):
                data = text.as_py()
                parts, at = [], 0
                for start, end, _ in scan(data) if data else ():
                    if start >= at:
                        parts += [data[at:start], mask]
                    at = max(at, end)
                out.append(b"".join([*parts, data[at:]]) if parts else data)
            masked = pa.array(out, type=pa.binary()).cast(pa.string())
            yield batch.set_column(column, batch.schema.field(column), masked.cast(batch.schema.field(column).type))

    return small_batches(docs).mapInArrow(run, docs.schema)
