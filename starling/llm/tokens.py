"""Token ids of whole texts, by a public tokenizer file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MARKS = ".,;:!?*%&#$|)"
KEPT_WORDS = 350_000  # words whose ids a worker remembers; beyond, it keeps those of the texts at hand


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file in `folder`, by default the one TOKENIZER_DIR names.

    It is read where the job is planned and sent to the tasks, so executors
    need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def texts_of(column: pa.Array) -> list[str]:
    """A text column as Python strings, null as ''; bytes that are not UTF-8 become U+FFFD."""
    try:
        return [text or "" for text in column.to_pylist()]
    except UnicodeDecodeError:
        return [(text or b"").decode("utf-8", "replace") for text in column.cast(pa.binary()).to_pylist()]


class SpacedEncoder:
    """Encodes texts with a tokenizer that ignores case and splits at spaces and before punctuation.

    Such a tokenizer gives each word the same ids wherever it stands, so a
    word is encoded once, without the marks that follow it and in lower case,
    and remembered.  Arrow tells the different words of many texts apart and puts
    their ids in place; the new ones are encoded together.  Words of
    letters alone are told apart by the ids that end a word, others by one of
    the tokenizer's added tokens between them.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = {token.content: number for number, token in self._tokenizer.get_added_tokens_decoder().items()}
        self._ids: dict[str, bytes] = {}
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, one after another."""
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids = pa.array(self._ids_of(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids))])[split.offsets]
        packed = memoryview(ids.buffers()[2] or b"")
        for start, end in pairwise(ends.tolist()):
            yield bytes(packed[start:end])

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of different words."""
        known, parted = self._ids, list(map(_plain, words))
        every = set(chain.from_iterable(parted))
        missing = every.difference(known)
        if len(known) + len(missing) > KEPT_WORDS:
            known = self._ids = {word: known[word] for word in every.difference(missing)}
        self._learn(missing)
        return [known[core] + known[marks] for core, marks in parted]

    def _learn(self, words: set[str]) -> None:
        between, number = next(iter(self._added.items()), ("", 0))
        letters = [word for word in words if word.isalpha() and (word.isascii() or word.lower().isalpha())] if self._ends_word.any() else []
        for start in range(0, len(letters), 10_000):
            part = letters[start:start + 10_000]
            ids = self._encode(" ".join(part))
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(part):
                self._keep(part, ids, [0, *ends.tolist()], ends.tolist())
        others = words.difference(self._ids)
        alone = [word for word in others if not between or any(token in word for token in self._added)]
        for word in alone:
            self._ids[word] = self._encode(word).tobytes()
        together = list(others.difference(alone))
        for start in range(0, len(together), 10_000):
            part = together[start:start + 10_000]
            ids = self._encode(between.join(part))
            cuts = np.flatnonzero(ids == number)
            self._keep(part, ids, [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)])

    def _keep(self, words: list[str], ids: np.ndarray, starts: list[int], ends: list[int]) -> None:
        packed = ids.tobytes()
        self._ids.update((word, packed[4 * start:4 * end]) for word, start, end in zip(words, starts, ends, strict=False))

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)


def _plain(word: str) -> tuple[str, str]:
    """The word and the marks after it; anything but letters before the marks leaves it whole.

    Only ASCII words are put in lower case, since other letters may depend on their neighbours.
    """
    core = word.rstrip(MARKS)
    small = core.lower()
    return (small if core.isascii() else core, word[len(core):]) if small.isalpha() else (word, "")


@lru_cache(maxsize=2)
def spaced_encoder(definition: str) -> SpacedEncoder:
    """One encoder per worker process, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return SpacedEncoder(definition)
