"""Language identification by a small bidirectional recurrent network over bytes.

Two gated recurrent layers read a text's UTF-8 bytes, one in each direction.
Their joint state gives every byte position a probability for each language;
a document's probabilities are the mean over all its positions.  The network
is trained here in NumPy by backpropagation through time.

Texts are read in windows of `WINDOW` bytes, so that many windows run side by
side and a long text costs no more per byte than a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import map_batches, pick
from starling.llm.tokens import texts_of

UNDETERMINED = "und"
WINDOW = 64
LANES = 1024  # windows read side by side
LETTER = regex.compile(r"\p{L}")


@dataclass
class Direction:
    """One gated recurrent layer: `inputs` (byte x 3 gates) and `states` (hidden x 3 gates).

    The gates are update, reset and candidate, in this order.
    """

    inputs: np.ndarray
    states: np.ndarray


@dataclass
class LanguageModel:
    languages: list[str]
    ahead: Direction
    back: Direction
    output: np.ndarray  # both directions' hidden states and a constant x languages

    def arrays(self) -> list[np.ndarray]:
        return [self.ahead.inputs, self.ahead.states, self.back.inputs, self.back.states, self.output]

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean over all byte positions of each text; zeros for an empty text."""
        sizes = np.array([len(t) for t in texts], np.int64)
        windows = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), windows)
        total = np.zeros((len(texts), len(self.languages)))
        padded = np.frombuffer(b"".join([t.ljust(-(-len(t) // WINDOW) * WINDOW, b"\0") for t in texts]), np.uint8)
        padded = padded.reshape(-1, WINDOW)
        first = np.cumsum(windows) - windows
        filled = np.minimum(WINDOW, np.repeat(sizes, windows) - (np.arange(len(owner)) - np.repeat(first, windows)) * WINDOW)
        for start in range(0, len(owner), LANES):
            part = slice(start, start + LANES)
            made = self.position_probabilities(padded[part])
            made *= np.arange(WINDOW)[:, None, None] < filled[part][None, :, None]
            np.add.at(total, owner[part], made.sum(0))
        return total / np.maximum(sizes, 1)[:, None]

    def position_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """(position, window, language) for `windows` (window x byte)."""
        steps = np.ascontiguousarray(windows.T)
        both = np.concatenate([_states(self.ahead, steps), _states(self.back, steps[::-1])[::-1]], axis=1)
        made = np.matmul(self.output[:-1].T, both)
        made += self.output[-1][:, None]
        made -= made.max(1, keepdims=True)
        np.exp(made, out=made)
        made /= made.sum(1, keepdims=True)
        return made.transpose(0, 2, 1)


def _states(layer: Direction, steps: np.ndarray) -> np.ndarray:
    """Hidden states (position, hidden, window) of one direction.

    A logistic gate is a shifted tanh of half its input, so each step needs
    one tanh for both gates and one for the candidate.
    """
    hidden = layer.states.shape[0]
    half = np.r_[np.full(2 * hidden, 0.5), np.ones(hidden)].astype(np.float32)
    inputs, states = (layer.inputs * half), np.ascontiguousarray((layer.states * half).T)
    out = np.empty((len(steps), hidden, steps.shape[1]), np.float32)
    state = np.zeros((hidden, steps.shape[1]), np.float32)
    for place, octets in enumerate(steps):
        given, kept = inputs[octets].T, states @ state
        gates = np.tanh(given[:2 * hidden] + kept[:2 * hidden])
        gates += 1
        gates *= 0.5
        candidate = kept[2 * hidden:]
        candidate *= gates[hidden:]
        candidate += given[2 * hidden:]
        np.tanh(candidate, out=candidate)
        state = np.subtract(state, candidate, out=out[place])
        state *= gates[:hidden]
        state += candidate
    return out


def _forward(layer: Direction, steps: np.ndarray) -> list[tuple]:
    """What each step needs for backpropagation: state before, gates, candidate, its state part, state after."""
    hidden, state, kept = layer.states.shape[0], np.zeros((steps.shape[1], layer.states.shape[0]), np.float32), []
    for octets in steps:
        given, held = layer.inputs[octets], state @ layer.states
        gates = 1 / (1 + np.exp(-(given[:, :2 * hidden] + held[:, :2 * hidden])))
        update, reset, part = gates[:, :hidden], gates[:, hidden:], held[:, 2 * hidden:]
        candidate = np.tanh(given[:, 2 * hidden:] + reset * part)
        after = candidate + update * (state - candidate)
        kept.append((state, update, reset, candidate, part, after))
        state = after
    return kept


def _backward(layer: Direction, steps: np.ndarray, kept: list[tuple], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of inputs and states, given those of the hidden states (position, window, hidden)."""
    to_states, later = np.zeros_like(layer.states), np.zeros_like(kept[0][0])
    to_gates = np.empty((*steps.shape, layer.inputs.shape[1]), np.float32)
    for place in range(len(steps) - 1, -1, -1):
        state, update, reset, candidate, part, _ = kept[place]
        later = later + wanted[place]
        on_candidate = later * (1 - update) * (1 - candidate ** 2)
        on_update = later * (state - candidate) * update * (1 - update)
        on_reset = on_candidate * part * reset * (1 - reset)
        to_gates[place] = np.concatenate([on_update, on_reset, on_candidate], axis=1)
        through = np.concatenate([on_update, on_reset, on_candidate * reset], axis=1)
        to_states += state.T @ through
        later = later * update + through @ layer.states.T
    octets, flat = steps.ravel(), to_gates.reshape(-1, to_gates.shape[2])
    to_inputs = np.stack([np.bincount(octets, flat[:, gate], 256) for gate in range(flat.shape[1])], axis=1)
    return to_inputs.astype(np.float32), to_states


def train(samples: list[tuple[str, bytes]], hidden: int = 8, rounds: int = 300, batch: int = 256, length: int = 32,
          rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """A model of the languages in `samples` (language, UTF-8 text), each language weighing the same.

    Every position of a window is taught its document's language.
    """
    random = np.random.default_rng(seed)
    languages = sorted({language for language, _ in samples})
    by_language = [np.frombuffer(b"\n".join(t for spoken, t in samples if spoken == language).ljust(length + 1, b" "), np.uint8)
                   for language in languages]
    fresh = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    model = LanguageModel(languages, Direction(fresh(256, 3 * hidden), fresh(hidden, 3 * hidden)),
                          Direction(fresh(256, 3 * hidden), fresh(hidden, 3 * hidden)), fresh(2 * hidden + 1, len(languages)))
    arrays = model.arrays()
    mean, square = [np.zeros_like(a) for a in arrays], [np.zeros_like(a) for a in arrays]
    for turn in range(1, rounds + 1):
        taught = random.integers(len(languages), size=batch)
        windows = np.stack([by_language[k][(at := random.integers(len(by_language[k]) - length)):at + length] for k in taught])
        gradients = _gradients(model, windows.T, taught)
        pace = rate * min(1, 2 * (1 - turn / (rounds + 1)))
        for value, gradient, m, s in zip(arrays, gradients, mean, square, strict=True):
            m += 0.1 * (gradient - m)
            s += 0.01 * (gradient ** 2 - s)
            value -= pace * (m / (1 - 0.9 ** turn)) / (np.sqrt(s / (1 - 0.99 ** turn)) + 1e-6)
    return model


def _gradients(model: LanguageModel, steps: np.ndarray, taught: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy over all positions, in the order of `model.arrays()`."""
    hidden = model.ahead.states.shape[0]
    ahead, back = _forward(model.ahead, steps), _forward(model.back, steps[::-1])
    both = np.concatenate([np.stack([k[-1] for k in ahead]), np.stack([k[-1] for k in back])[::-1],
                           np.ones((*steps.shape, 1), np.float32)], axis=2)
    scores = both @ model.output
    chance = np.exp(scores - scores.max(2, keepdims=True))
    chance /= chance.sum(2, keepdims=True)
    chance[:, np.arange(len(taught)), taught] -= 1
    chance /= steps.size
    to_output = both.reshape(-1, both.shape[2]).T @ chance.reshape(-1, chance.shape[2])
    wanted = chance @ model.output[:-1].T
    return [*_backward(model.ahead, steps, ahead, wanted[:, :, :hidden]),
            *_backward(model.back, steps[::-1], back, wanted[::-1, :, hidden:]), to_output]


def labelled_samples(docs: DataFrame, per_language: int = 400, chars: int = 400, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang") -> list[tuple[str, bytes]]:
    """Passages for training: about `per_language` documents of each language, `chars` characters from each.

    Documents and passages are chosen by a hash of the id, so a run can be
    repeated.  Rows without text or language are left out.
    """
    rows = pick(docs, id=id_col, text=text_col, lang=lang_col).filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return []
    chosen = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("document")), F.lit(1_000_000))
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(int(1_300_000 * per_language / size) + 1))
                         for lang, size in sizes.items()])
    room = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    place = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("passage")), room).cast("int") + 1
    passages = rows.filter(chosen < share).select("id", "lang", F.substring("text", place, F.lit(chars)).alias("passage"))
    found: dict[str, list] = {}
    for row in sorted(passages.collect(), key=lambda r: (r["lang"], str(r["id"]), r["passage"])):
        found.setdefault(row["lang"], []).append(row["passage"].encode())
    return [(lang, text) for lang, texts in found.items() for text in texts[:2 * per_language]]


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, language, score) for every row's whole text.

    `score` is the mean probability of the language.  A text that is null or
    has no letter is 'und' with score 0, and so is every text without a model.
    Repeated rows stay repeated.
    """
    rows = pick(docs, id=id_col, text=text_col)

    def run(batch: pa.RecordBatch) -> dict:
        language, score = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
        texts = texts_of(batch.column("text"))
        spoken = [n for n, text in enumerate(texts) if model and LETTER.search(text)]
        for part in _by_size(spoken, texts):
            chances = model.document_probabilities([texts[n].encode() for n in part])
            for n, chance in zip(part, chances, strict=True):
                best = int(chance.argmax())
                language[n], score[n] = model.languages[best], min(1.0, float(chance[best]))
        return {"id": batch.column("id"), "language": language, "score": score}

    return map_batches(rows, run, f"id {dict(rows.dtypes)['id']}, language string, score double")


def _by_size(rows: list[int], texts: list[str], most: int = 1 << 22):
    """Runs of rows with about `most` characters each."""
    part, size = [], 0
    for n in rows:
        part.append(n)
        size += len(texts[n])
        if size > most:
            yield part
            part, size = [], 0
    if part:
        yield part
