"""Byte-pair encoding by a deterministic automaton, and decoding by its labels.

The automaton reads tokens: its arcs carry them, and its state after an arc
is that of the token just read.  At first there are only the 256 bytes, and
each may follow each.  The merges are then applied in order.  The gadget of
merge (u, v) -> w does three things:

* the state of u loses its arc v, since u and v are now written as w;
* every state that has an arc u gains an arc w;
* w gets a state that is a copy of v's.

A path through the finished automaton spells a text in exactly the tokens
that the merges give, and each text has one such path.  All arcs of 50,000
states would fill gigabytes, so the gadgets are compiled into two tables, when
a token came up and when a pair was merged, from which any arc follows in a
few steps.  Arcs are kept once looked up.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starling.llm.common import map_batches, pick
from starling.llm.tokens import texts_of

# How byte-level tokenizers of this kind split a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LONE_SPACES = re.compile(r"(?<=\S) (?=\S)")
WIDE_SPACES = re.compile(r"\s\s")
# What a worker remembers at most, of words and of runs between spaces; it starts afresh beyond.
KEPT_BYTES = 48 << 20
ENTRY_BYTES = 200  # of an entry besides its text and ids
LONG_WORD = 64  # characters; longer ones hardly come again and are not remembered
KEPT_ARCS = 400_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173}
    hidden = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Remembered(dict):
    """Results of a function by argument, made when first asked for."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self._make, self._size = make, 0

    def __missing__(self, key: str) -> bytes:
        made = self._make(key)
        if len(key) <= LONG_WORD:
            if self._size > KEPT_BYTES:
                self.clear()
                self._size = 0
            self._size += len(key) + len(made) + ENTRY_BYTES
            self[key] = made
        return made


class MergeAutomaton:
    """The automaton of one tokenizer file's merges."""

    def __init__(self, definition: str):
        given = json.loads(definition)
        vocabulary, letters = given["model"]["vocab"], byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        self.labels: dict[int, bytes] = {}
        self.added = {t["content"]: t["id"] for t in given["added_tokens"]}
        for token, number in vocabulary.items():
            self.labels[number] = token.encode() if token in self.added else spell(token)
        self.labels |= {number: token.encode() for token, number in self.added.items()}
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self._parts: dict[int, tuple[int, int, int]] = {}  # token: when it came up, left part, right part
        self._merged: dict[tuple[int, int], int] = {}  # when a pair was merged
        self._arcs: dict[int, bool] = {}  # by state and token in one number
        self._words = Remembered(lambda word: array("I", self.word_ids(word.encode())).tobytes())
        self._spaced = Remembered(lambda run: self._split_ids(" " + run))
        self.tokens = {self.labels[vocabulary[c]]: vocabulary[c] for c in letters}
        for time, merge in enumerate(given["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self._add_gadget(time, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.longest = max(map(len, self.tokens))

    def _add_gadget(self, time: int, left: int, right: int, whole: int) -> None:
        # Without such an arc the merge never applies.  Twice the time leaves room for "just after".
        if self.labels[left] in self.tokens and self.labels[right] in self.tokens and self._follows(left, right, 2 * time):
            self._parts.setdefault(whole, (time, left, right))
            self.tokens[self.labels[whole]] = whole
        self._merged[left, right] = time

    def _follows(self, state: int, token: int, before: int) -> bool:
        """Whether the state has an arc for the token, counting the merges before the given (doubled) time."""
        while True:
            merged = self._merged.get((state, token))
            if merged is not None and 2 * merged < before:
                return False
            state_parts, token_parts = self._parts.get(state), self._parts.get(token)
            if state_parts is None and token_parts is None:
                return True
            if state == token:
                before, state, token = 2 * state_parts[0], state_parts[2], state_parts[1]
            elif state_parts is None or token_parts is not None and token_parts[0] > state_parts[0]:
                before, token = 2 * token_parts[0] + 1, token_parts[1]
            else:
                before, state = 2 * state_parts[0], state_parts[2]

    def arc(self, state: int, token: int) -> bool:
        found = self._arcs.get(state << 32 | token)
        if found is None:
            if len(self._arcs) > KEPT_ARCS:
                self._arcs.clear()
            found = self._arcs[state << 32 | token] = self._follows(state, token, 2 * len(self._merged) + 2)
        return found

    def word_ids(self, word: bytes) -> list[int]:
        """The tokens on the one path that spells the word.

        Longer tokens are tried first.  A place from which the path cannot go
        on is never entered again, so the steps grow with the word's length.
        """
        token_of, known_arc, arc, longest = self.tokens.get, self._arcs.get, self.arc, self.longest
        path: list[int] = []
        state, place, size, dead = None, 0, min(len(word), longest), set()
        while place < len(word):
            while size:
                token = token_of(word[place:place + size])
                if token is not None and (state is None or known_arc(state << 32 | token) or arc(state, token)) and place + size not in dead:
                    break
                size -= 1
            if size:
                path.append(token)
                state = token
                place += size
                size = min(len(word) - place, longest)
            else:
                dead.add(place)
                size = len(self.labels[path.pop()])
                place -= size
                size -= 1
                state = path[-1] if path else None
        return path

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if self._split is None or not any(token in text for token in self.added):
            return self._plain_ids(text)
        return b"".join(self.added[part].to_bytes(4, "little") if part in self.added else self._plain_ids(part)
                        for part in self._split.split(text))

    def _plain_ids(self, text: str) -> bytes:
        # A single space between two visible characters always begins a word, so the runs between such spaces are remembered.
        first, *rest = LONE_SPACES.split(text) if WIDE_SPACES.search(text) else text.split(" ")
        return self._split_ids(first) + b"".join(map(self._spaced.__getitem__, rest))

    def _split_ids(self, text: str) -> bytes:
        return b"".join(map(self._words.__getitem__, WORDS.findall(text)))

    def decode(self, ids: bytes) -> str:
        """The labels of the ids one after another; an unknown id has none."""
        labels = self.labels
        try:
            text = b"".join(map(labels.__getitem__, np.frombuffer(ids, np.uint32).tolist()))
        except KeyError:
            text = b"".join(labels.get(i, b"") for i in np.frombuffer(ids, np.uint32).tolist())
        return text.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def automaton(definition: str) -> MergeAutomaton:
    """One automaton per worker process, kept between tasks."""
    return MergeAutomaton(definition)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids binary) of every row's whole text: little-endian unsigned 32-bit token ids.

    `tokenizer` is the text of a byte-level tokenizer file (see
    `tokens.tokenizer_file`).  The ids are those of the tokenizers library
    without special tokens around the text.  Null and empty texts have no ids;
    repeated rows stay repeated.
    """
    rows = pick(docs, id=id_col, text=text_col)

    def run(batch: pa.RecordBatch) -> dict:
        machine = automaton(tokenizer)
        return {"id": batch.column("id"), "ids": [machine.encode(text) for text in texts_of(batch.column("text"))]}

    return map_batches(rows, run, f"id {dict(rows.dtypes)['id']}, ids binary")


def decode(encoded: DataFrame, tokenizer: str, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """(id, ids, text): the text that the token ids stand for; null ids give ''."""
    rows = pick(encoded, id=id_col, ids=ids_col)

    def run(batch: pa.RecordBatch) -> dict:
        machine = automaton(tokenizer)
        return {"id": batch.column("id"), "ids": batch.column("ids"),
                "text": [machine.decode(ids or b"") for ids in batch.column("ids").to_pylist()]}

    return map_batches(rows, run, f"id {dict(rows.dtypes)['id']}, ids binary, text string")


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, text): what `encode` and then `decode` give, in one step, so that each worker holds one automaton."""
    rows = pick(docs, id=id_col, text=text_col)

    def run(batch: pa.RecordBatch) -> dict:
        machine = automaton(tokenizer)
        ids = [machine.encode(text) for text in texts_of(batch.column("text"))]
        return {"id": batch.column("id"), "ids": ids, "text": [machine.decode(i) for i in ids]}

    return map_batches(rows, run, f"id {dict(rows.dtypes)['id']}, ids binary, text string")
