"""Toxicity: a bidirectional gated recurrent network with attention pooling, in numpy.

A text is read in overlapping windows of words. Each word enters the network
with what its spelling as a whole and its character sequences say about the
label; the network reads the window in both directions, attention weighs the
positions, and the text gets the score of its worst window.

The network learns from a bounded sample of labelled documents and is then sent
to the tasks that score the corpus, where it is a few small matrices and two
lookup tables.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.sampling import held_out, training_texts
from sluice.llm.shingles import mix
from sluice.llm.tables import read_table

WINDOW, STRIDE = 64, 32
HIDDEN = 8
INPUTS = 4
# Labelled documents of each kind to learn from.
TRAINING_TEXTS = 2500
EPOCHS = 8
# Few labelled texts are gone through more often.
LEAST_STEPS = 250
LEAST_SEEN = 4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, and of their sequences of four to six characters, beginning marked, with each one's word."""
    lengths = np.array([len(w) + 1 for w in words])
    codes = np.frombuffer("".join(f"^{w}" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - starts[owner]
    whole = mix(np.add.reduceat(mix(codes) * (mix(place.astype(np.uint64) + np.uint64(1)) | np.uint64(1)), starts))
    sequences, owners = [], []
    for n in (4, 5, 6):
        inside = np.flatnonzero(place + n <= lengths[owner])
        found = np.full(len(inside), n, np.uint64)
        for i in range(n):
            found = mix(found * np.uint64(0x9E3779B97F4A7C15) + codes[inside + i])
        sequences.append(found)
        owners.append(owner[inside])
    return whole, np.concatenate(sequences), np.concatenate(owners)


class LogOdds:
    """What hashed items say about the label, held as two arrays, which take a tenth of a dict's memory."""

    def __init__(self):
        self.items, self.counts = np.zeros(0, np.uint64), np.zeros((2, 0), np.float32)

    def add(self, items: np.ndarray, label: int, n: np.ndarray) -> None:
        """Count ``items``, each of which ``n`` texts with ``label`` hold."""
        found, place = np.unique(items, return_inverse=True)
        n = np.bincount(place, n, len(found))
        every = np.union1d(self.items, found)
        counts = np.zeros((2, len(every)), np.float32)
        counts[:, np.searchsorted(every, self.items)] = self.counts
        counts[label, np.searchsorted(every, found)] += n
        self.items, self.counts = every, counts

    def weigh(self, share: float) -> None:
        """Turn the counts into log odds; the labels' texts are in proportion ``share``."""
        clean, toxic = self.counts
        odds = np.log((toxic + share) / (clean + 1) / share)
        kept = (clean + toxic >= LEAST_SEEN) & (np.abs(odds) > 0.3)
        self.items, self.odds, self.counts = self.items[kept], odds[kept].astype(np.float32), None

    def __call__(self, items: np.ndarray) -> np.ndarray:
        """The items' log odds, 0 for those that tell nothing."""
        if not len(self.items):
            return np.zeros(len(items), np.float32)
        at = np.minimum(np.searchsorted(self.items, items), len(self.items) - 1)
        return np.where(self.items[at] == items, self.odds[at], np.float32(0))


class WordInputs:
    """What words and character sequences say about the label, learnt from labelled texts."""

    def __init__(self, texts: list[list[str]], labels: np.ndarray):
        counts = [Counter(), Counter()]
        for words, label in zip(texts, labels):
            counts[int(label)].update(set(words))
        share = (np.count_nonzero(labels) + 1) / (np.count_nonzero(labels == 0) + 1)
        self.words, self.sequences = LogOdds(), LogOdds()
        for label, of_label in enumerate(counts):
            # A stretch of words at a time, as each has many sequences.
            for some in batched(of_label.items(), 20_000):
                words, seen = zip(*some)
                whole, parts, owner = _hashes(list(words))
                seen = np.array(seen, float)
                self.words.add(whole, label, seen)
                self.sequences.add(parts, label, seen[owner])
        self.words.weigh(share)
        self.sequences.weigh(share)

    def __call__(self, words: list[str]) -> np.ndarray:
        """A row of inputs for each word."""
        whole, parts, owner = _hashes(words)
        odds, n = self.sequences(parts), np.bincount(owner, minlength=len(words))
        most = np.full(len(words), -np.inf, np.float32)
        np.maximum.at(most, owner, odds)
        most[n == 0] = 0
        mean = np.bincount(owner, odds, len(words)) / np.maximum(n, 1)
        return np.stack([self.words(whole) / 3, most / 3, mean, np.ones(len(words))], 1).astype(np.float32)


class AttentionGRU:
    """Both directions' gates, the attention over positions and the output layer."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)

        def scale(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.4, shape).astype(np.float32)

        self.weights = {}
        for side in "fb":
            self.weights |= {f"W{side}": scale(INPUTS, 3 * HIDDEN), f"U{side}": scale(HIDDEN, 3 * HIDDEN), f"c{side}": np.zeros(3 * HIDDEN, np.float32)}
        self.weights |= {"v": scale(2 * HIDDEN), "o": scale(2 * HIDDEN), "d": np.zeros(1, np.float32)}

    def _read(self, side: str, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each position; ``x`` holds the positions' shares of the gates."""
        u, h = self.weights[f"U{side}"], np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        order = range(len(x)) if side == "f" else range(len(x) - 1, -1, -1)
        for t in order:
            g = h @ u
            gates = _sigmoid(x[t, :, : 2 * HIDDEN] + g[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = 2 * _sigmoid(2 * (x[t, :, 2 * HIDDEN :] + r * g[:, 2 * HIDDEN :])) - 1
            if keep is not None:
                keep.append((t, h, z, r, new, g[:, 2 * HIDDEN :]))
            h = new + z * (h - new)
            states[t] = h
        return states

    def gates(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """The words' shares of both directions' gates."""
        return {side: inputs @ self.weights[f"W{side}"] + self.weights[f"c{side}"] for side in "fb"}

    def _pool(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = np.where(real, states @ self.weights["v"], -1e9)
        focus = np.exp(scores - scores.max(0))
        focus /= focus.sum(0)
        pooled = np.einsum("tb,tbh->bh", focus, states)
        return focus, pooled, _sigmoid(pooled @ self.weights["o"] + self.weights["d"])

    def scores(self, gates: dict[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
        """Toxicity of windows: word numbers by position and window, -1 beyond the text."""
        states = np.concatenate([self._read(side, gates[side][windows]) for side in "fb"], axis=2)
        return self._pool(states, windows >= 0)[2]

    def gradients(self, inputs: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, kept = self.weights, {"f": [], "b": []}
        gates = self.gates(inputs)
        states = np.concatenate([self._read(side, gates[side], kept[side]) for side in "fb"], axis=2)
        focus, pooled, score = self._pool(states, real)
        error = ((score - labels) / len(labels)).astype(np.float32)
        out = {"o": pooled.T @ error, "d": error.sum(keepdims=True)}
        to_pooled = np.outer(error, w["o"])
        to_focus = np.einsum("bh,tbh->tb", to_pooled, states)
        to_scores = focus * (to_focus - (focus * to_focus).sum(0))
        out["v"] = np.einsum("tb,tbh->h", to_scores, states)
        to_states = focus[:, :, None] * to_pooled + to_scores[:, :, None] * w["v"]
        for i, side in enumerate("fb"):
            u, carried = w[f"U{side}"], np.zeros((len(labels), HIDDEN), np.float32)
            to_gates, to_u = np.empty_like(gates[side]), np.zeros_like(u)
            for t, before, z, r, new, held in reversed(kept[side]):
                d = carried + to_states[t, :, i * HIDDEN : (i + 1) * HIDDEN]
                d_new = d * (1 - z) * (1 - new**2)
                d_gates = np.concatenate([d * (before - new) * z * (1 - z), d_new * held * r * (1 - r)], axis=1)
                to_gates[t] = np.concatenate([d_gates, d_new], axis=1)
                d_held = np.concatenate([d_gates, d_new * r], axis=1)
                to_u += before.T @ d_held
                carried = d * z + d_held @ u.T
            out |= {f"U{side}": to_u, f"c{side}": to_gates.sum((0, 1)), f"W{side}": np.einsum("tbi,tbg->ig", inputs, to_gates)}
        return out

    def fit(self, inputs: np.ndarray, real: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 11) -> None:
        """Adam on cross-entropy; ``inputs`` are (position, window, input)."""
        rng, step = np.random.default_rng(seed), 0
        epochs = max(epochs, LEAST_STEPS // max(1, len(labels) // 128))
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for rows in np.array_split(order, max(1, len(order) // 128)):
                step += 1
                for k, g in self.gradients(inputs[:, rows], real[:, rows], labels[rows]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    rate = 0.02 * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.weights[k] = (self.weights[k] - rate * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)


def window_starts(n_words: int) -> list[int]:
    """Starts of overlapping windows that cover a text; the last one ends with it."""
    last = max(0, n_words - WINDOW)
    return [*range(0, last, STRIDE), last]


class ToxicityModel:
    """Scores texts between 0 and 1; texts without words score 0."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        # Equal words of all texts are one object.
        same: dict[str, str] = {}
        words = [[same.setdefault(w, w) for w in t.lower().split()] for t in texts]
        self.network = None
        if len(set(labels.tolist())) < 2:
            self.constant = float(labels.mean()) if len(labels) else 0.0
            return
        # Log odds of one half of the texts are inputs when learning from the other half, so that
        # words seen once are not mistaken for evidence; the final inputs use both halves.
        inputs, real, targets = [], [], []
        half = np.zeros(len(words), int)
        for label in (0, 1):
            half[labels == label] = np.arange(np.count_nonzero(labels == label)) % 2
        for side in (0, 1):
            known = WordInputs([w for w, s in zip(words, half) if s != side], labels[half != side])
            for text, label in ((w, y) for w, y, s in zip(words, labels, half) if s == side and w):
                values = known(text)
                signal = values[:, :2].max(1)
                starts = window_starts(len(text))
                strength = np.array([signal[s : s + WINDOW].max() for s in starts])
                chosen = [starts[int(strength.argmax())]]
                if not label:
                    chosen += [starts[len(starts) // 2], starts[-1]]
                for start in dict.fromkeys(chosen):
                    part = values[start : start + WINDOW]
                    inputs.append(np.pad(part, ((0, WINDOW - len(part)), (0, 0))))
                    real.append(np.arange(WINDOW) < len(part))
                    targets.append(label)
        self.known = WordInputs(words, labels)
        self.network = AttentionGRU()
        self.network.fit(np.stack(inputs, 1), np.stack(real, 1), np.array(targets, np.float32))

    def __call__(self, texts: Iterator[str | None]) -> Iterator[float]:
        if self.network is None:
            yield from (self.constant if (t or "").split() else 0.0 for t in texts)
            return
        numbers: dict[str, int] = {}
        values = array("f")
        words: list[int] = []
        texts_windows: list[int] = []
        starts: list[np.ndarray] = []

        def flush() -> Iterator[float]:
            used, every = np.unique(np.array(words, np.int64), return_inverse=True)
            inputs = np.array(values, np.float32).reshape(-1, INPUTS)[used]
            gates = {k: np.vstack([v, np.zeros((1, 3 * HIDDEN), np.float32)]) for k, v in self.network.gates(inputs).items()}
            at = np.concatenate(starts) if starts else np.zeros((0, 2), np.int64)
            every, found = np.append(every, -1), []
            for first in range(0, len(at), 1024):
                begin, end = at[first : first + 1024].T
                place = begin + np.arange(WINDOW)[:, None]
                found.append(self.network.scores(gates, np.where(place < end, every[np.minimum(place, len(words))], -1)))
            scores = np.concatenate(found) if found else np.zeros(0)
            done = 0
            for n in texts_windows:
                yield float(scores[done : done + n].max()) if n else 0.0
                done += n

        for text in texts:
            begin = len(words)
            own = (text or "").lower().split()
            new = list(set(own).difference(numbers))
            if new:
                numbers.update(zip(new, range(len(numbers), len(numbers) + len(new))))
                values.frombytes(self.known(new).tobytes())
            words.extend(map(numbers.__getitem__, own))
            spans = np.array([(begin + s, len(words)) for s in window_starts(len(own))]) if own else np.zeros((0, 2), np.int64)
            starts.append(spans)
            texts_windows.append(len(spans))
            if len(words) > 200_000:
                yield from flush()
                words, texts_windows, starts = [], [], []
                if len(numbers) > 200_000:
                    numbers, values = {}, array("f")
        yield from flush()


def fit_toxicity(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", per_label: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from at most ``per_label`` documents of each label, none of them held out."""
    sample = training_texts(documents, labels, doc_id, text, label, per_label)
    return ToxicityModel(sample["text"].tolist(), sample["label"].to_numpy(np.int64))


def score_toxicity(documents: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text.

    There is one output row per input row, repeated rows and rows without an id
    included. NULL, empty and blank texts score 0. Without labels of both kinds to
    learn from, every other text scores their share. Other columns are ignored.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = list(shared.value(x.as_py() for x in batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose text scores below ``threshold``, all columns kept."""
    place = documents.columns.index(text)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value(x.as_py() for x in batch.column(place))
            yield batch.filter(pa.array([s < threshold for s in scores], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder scored for toxicity by a model that learns from its labels."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(documents, read_table(spark, folder, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
