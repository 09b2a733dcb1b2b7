"""Repair of chat transcripts: blank, repeated and cut-off turns go, and roles alternate again.

The cheapest edits of a conversation come from a dynamic program over its turns. Its states are the roles
that may have spoken last. The edits that lead to a state are a string of letters; strings that begin alike
share their nodes, so a turn adds a handful of nodes however long the conversation is. Of equally cheap
edits the string that sorts first wins.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLANKS = " \t\n\x0b\x0c\r"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Who may speak after whom: role initial and the state that it leads to.
_NEXT = {_START: {"s": _SYSTEM, "u": _USER}, _SYSTEM: {"u": _USER}, _USER: {"a": _ASSISTANT}, _ASSISTANT: {"u": _USER}}
_NAMES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}
_REROLE, _DELETE, _INSERT, _TRUNCATED = 1, 2, 5, 5
#: From any state the remaining turns cost at most this much more than from any other.
_SPREAD = 2 * _INSERT


class EditStrings:
    """Strings of letters as linked nodes that share their beginnings; node 0 is the empty string.

    A node knows its parent, one ancestor farther up at a distance that depends on its length alone, and a
    rolling hash of its string. Ancestors at any distance are then a logarithmic number of steps away.
    """

    def __init__(self, modulus: int = (1 << 61) - 1):
        self.modulus, self.letters = modulus, bytearray(1)
        self.parent, self.jump, self.length, self.hash = (array("q", [0]) for _ in range(4))

    def add(self, node: int, letter: str) -> int:
        """The node of the string of `node` with `letter` behind it."""
        jump, length, far = self.jump, self.length, self.jump[node]
        even = length[node] - length[far] == length[far] - length[jump[far]]
        self.letters.append(ord(letter))
        self.parent.append(node)
        jump.append(jump[far] if even else node)
        self.hash.append((self.hash[node] * 1_000_003 + ord(letter)) % self.modulus)
        length.append(length[node] + 1)
        return len(length) - 1

    def _first(self, node: int, length: int) -> int:
        """The ancestor that holds the first `length` letters."""
        while self.length[node] > length:
            far = self.jump[node]
            node = far if self.length[far] >= length else self.parent[node]
        return node

    def spell(self, node: int) -> str:
        out = bytearray()
        while node:
            out.append(self.letters[node])
            node = self.parent[node]
        return out[::-1].decode()

    def before(self, x: int, y: int) -> bool:
        """Whether the string of `x` sorts before that of `y`.

        Hashes locate the first letter that differs. Equal strings grow from one node, so where equal hashes
        belong to different nodes the strings are spelled out and compared."""
        shorter = min(self.length[x], self.length[y])
        a, b, hashed, parent, jump = self._first(x, shorter), self._first(y, shorter), self.hash, self.parent, self.jump
        if a == b:
            return self.length[x] < self.length[y]
        if hashed[a] == hashed[b]:
            return self.spell(x) < self.spell(y)
        while hashed[parent[a]] != hashed[parent[b]]:
            up = jump if hashed[jump[a]] != hashed[jump[b]] else parent
            a, b = up[a], up[b]
        if parent[a] != parent[b]:
            return self.spell(x) < self.spell(y)
        return self.letters[a] < self.letters[b]


class Conversation:
    """Faults and cheapest repair of one conversation whose turns arrive in order.

    Without `keep_messages` no text is held: each state carries the running hash of its repaired text."""

    def __init__(self, keep_messages: bool = False):
        self.turns, self.seen, self.last_turn, self.first_turn, self.distinct = [] if keep_messages else None, set(), None, None, 0
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.last_initial, self.edits = None, EditStrings()
        self.live = {_START: (0, 0, hashlib.sha256())}  # state: cost, edits, hash of the repaired text
        self._insert()

    def _offer(self, states: dict, state: int, cost: int, node: int, letter: str, *more) -> bool:
        """Enter `state` with the edits of `node` and `letter` unless it has better ones."""
        held = states.get(state)
        if held and held[0] < cost:
            return False
        new = self.edits.add(node, letter)
        if held and held[0] == cost and self.edits.before(held[1], new):
            return False
        states[state] = (cost, new, *more)
        return True

    def _insert(self) -> None:
        """Let an empty turn follow wherever that is the cheapest way into a state."""
        for state in (_START, _SYSTEM, _ASSISTANT, _USER):
            if state in self.live:
                cost, node, said = self.live[state]
                (initial, target), = ((i, t) for i, t in _NEXT[state].items() if i in _NAMES)
                if self._offer(self.live, target, cost + _INSERT, node, "I", None):
                    self.live[target] = (*self.live[target][:2], self._say(said, state, _NAMES[initial], ""))

    @staticmethod
    def _say(said, state: int, role: str, text: str):
        out = said.copy()
        out.update(f"{'' if state == _START else chr(10)}{role}:{text}".encode("utf-8", "replace"))
        return out

    def add(self, turn: int | None, role: str, text: str) -> None:
        """Take the next turn."""
        if self.turns is not None:
            self.turns.append((role, text))
        if turn is not None and turn != self.last_turn:
            self.first_turn, self.last_turn, self.distinct = turn if self.first_turn is None else self.first_turn, turn, self.distinct + 1
        initial, end = role[:1], text.rstrip(_BLANKS)[-1:]
        self.illegal += self.last_initial is not None and self.last_initial + initial not in _LEGAL
        self.last_initial = initial

        row = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
        blank, duplicate = not end, row in self.seen
        truncated = not blank and not duplicate and end not in ".!?"
        self.seen.add(row)
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + (duplicate and not blank), self.truncated + truncated

        states = {}
        for state, (cost, node, said) in self.live.items():
            self._offer(states, state, cost + _DELETE, node, "D", said, state, None)
            if not blank and not duplicate:
                for spoken, target in _NEXT[state].items():
                    if spoken == initial:
                        self._offer(states, target, cost + _TRUNCATED * truncated, node, "K", said, state, role)
                    elif spoken in _NAMES:
                        self._offer(states, target, cost + _TRUNCATED * truncated + _REROLE, node, "R", said, state, _NAMES[spoken])
        most = min(s[0] for s in states.values()) + _SPREAD
        self.live = {to: (cost, node, said if name is None else self._say(said, state, name, text))
                     for to, (cost, node, said, state, name) in states.items() if cost <= most}
        self._insert()

    def result(self) -> tuple:
        """gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256 and, if kept, messages."""
        cost, node, said = self.live.get(_ASSISTANT) or self.live[_START]
        other = self.live.get(_START)
        if other and (other[0] < cost or other[0] == cost and self.edits.before(other[1], node)):
            cost, node, said = other
        audit = self.edits.spell(node)
        gaps = self.last_turn - self.first_turn + 1 - self.distinct if self.distinct else 0
        found = gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit, said.hexdigest()
        return found if self.turns is None else (*found, self._messages(audit))

    def _messages(self, audit: str) -> list[dict[str, str]]:
        out, turns = [], iter(self.turns)
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(turns)
            if edit in "IR":
                role = "assistant" if out and out[-1]["role"][:1] == "u" else "user"
            if edit != "D":
                out.append({"role": role, "text": text})
        return out


def repair_conversations(turns: DataFrame, keep_messages: bool = True) -> DataFrame:
    """Faults and cheapest repair of every conversation in `turns` (conv_id, turn, role, text).

    Turns count in the order of `turn`, nulls first; ties go by role and text. A turn is blank (nothing but
    ASCII white space), else a duplicate (role and text stood earlier in the conversation), else truncated (the
    last character is none of `.!?`), or sound. Repaired role initials read s, u, a, u, a, ... with the first s
    optional, or there are no turns. Edits: K keeps a turn (0), R gives it to user or assistant (1), D deletes
    it (2; a must for blank and duplicate turns), I inserts an empty turn (5); a truncated turn that stays
    costs 5 more.

    One row per conversation: conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated, illegal (neighbours whose initials are not su, ua or au), cost, audit (the letters of
    the edits in order; of equally cheap ones the string that sorts first), repaired_sha256 (of the repaired
    turns as `role:text` lines) and, with `keep_messages`, messages (role, text).

    A null role is an unknown one and a null text is blank. A row without turn, role and text only names a
    conversation, as an outer join gives for one without turns: zeros, an empty audit and no messages. Rows
    without conv_id are one conversation. Repeated rows are duplicates, other columns are ignored, and an
    empty table gives no rows. A conversation passes through one task in order, as its hash must; without
    `keep_messages` the task holds some 200 bytes per turn and no texts.
    """
    fields = [("conv_id", "long"), *[(n, "long") for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", "string"), ("repaired_sha256", "string")]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    if keep_messages:
        fields.append(("messages", "array<struct<role: string, text: string>>"))
        kinds.append(pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation, done = None, None, []
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds, strict=True)], [n for n, _ in fields])
        for batch in batches:
            for conv_id, turn, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if conversation is None or conv_id != current:
                    if conversation:
                        done.append((current, *conversation.result()))
                    current, conversation = conv_id, Conversation(keep_messages)
                if turn is not None or role is not None or text is not None:
                    conversation.add(turn, role or "", text or "")
            if done:
                yield flush()
                done.clear()
        if conversation:
            done.append((current, *conversation.result()))
            yield flush()

    own = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    ordered = own.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(repair, ", ".join(f"{n} {k}" for n, k in fields))
