"""Language identification by error-correcting output codes over character sequences.

Every language gets a codeword of bits. One binary classifier per bit predicts it
from the text's byte sequences (one to three bytes of the lower-cased text,
hashed into a fixed number of counters). The text gets the language whose
codeword costs least, each bit's loss weighted by how reliable its classifier
was; a near tie is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.sampling import held_out, training_texts
from sluice.llm.tables import read_table

COUNTERS = 1 << 13
# Documents of each language to learn from.
TRAINING_TEXTS = 400
MOST_BITS = 31
# Bytes counted together; bounds the memory of the intermediate arrays.
STRETCH = 1 << 20
UNDETERMINED = "und"
CLEAR_LEAD = 0.2


def codewords(classes: int, seed: int = 5) -> np.ndarray:
    """One row of +1 and -1 per class: every way to part few classes in two, random ways for many."""
    if 2 ** max(0, classes - 1) - 1 <= MOST_BITS:
        splits = np.arange(1, 2 ** max(1, classes - 1))
        return np.where((splits >> np.arange(classes)[:, None]) & 1, 1, -1)[:, : max(1, len(splits))]
    rng = np.random.default_rng(seed)
    bits = max(MOST_BITS, int(10 * np.log2(classes)))
    found = [rng.choice([-1, 1], (classes, bits)) for _ in range(50)]
    # Keep the draw whose closest two codewords are furthest apart.
    return min(found, key=lambda c: (c @ c.T - 2 * bits * np.eye(classes, dtype=int)).max())


def sequence_counts(text: str) -> np.ndarray:
    """Weights of a text's hashed byte sequences, on a logarithmic scale and of unit length."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    total = np.zeros(COUNTERS)
    for first in range(0, len(data), STRETCH):
        one = data[first : first + STRETCH + 2].astype(np.uint32)
        two = one[:-1] * np.uint32(257) + one[1:]
        three = two[:-1] * np.uint32(263) + one[2:]
        for n, codes in enumerate((one[: STRETCH], two[: STRETCH], three[: STRETCH])):
            hashed = (codes + np.uint32(n * 7919)) * np.uint32(2654435761) >> np.uint32(19)
            total += np.bincount(hashed, minlength=COUNTERS)
    total = np.log1p(total)
    return total / max(1e-9, np.sqrt(total @ total))


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class LanguageModel:
    """Bit classifiers, their reliabilities and the codewords of the learnt languages."""

    def __init__(self, texts: list[str], languages: list[str], steps: int = 200):
        known = [(t, x) for t, x in zip(texts, languages) if has_letter(t)]
        self.languages = sorted({x for _, x in known})
        self.codes = codewords(len(self.languages)) if self.languages else np.zeros((0, 1), int)
        self.weights, self.bias = np.zeros((COUNTERS, self.codes.shape[1])), np.zeros(self.codes.shape[1])
        self.trust = np.ones(self.codes.shape[1])
        if len(self.languages) < 2:
            return
        # A short piece of each text is learnt beside the whole, so that short texts are known too.
        rng = np.random.default_rng(3)
        examples, rows = [], []
        for text, language in known:
            long = int(rng.integers(10, 120))
            begin = int(rng.integers(0, max(1, len(text) - long)))
            for part in (text, text[begin : begin + long]):
                examples.append(sequence_counts(part))
                rows.append(self.languages.index(language))
        x, wanted = np.array(examples), self.codes[rows]
        first, second = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, steps + 1):
            slope = -wanted / (1 + np.exp(wanted * (x @ self.weights + self.bias))) / len(x)
            grown = x.T @ slope + 1e-6 * self.weights
            first, second = 0.9 * first + 0.1 * grown, 0.99 * second + 0.01 * grown**2
            self.weights -= 0.3 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
            self.bias -= 2 * slope.sum(0)
        right = (np.sign(x @ self.weights + self.bias) == wanted).mean(0)
        self.trust = np.maximum(right - 0.5, 0.01)
        self.trust /= self.trust.mean()

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its share of the evidence, and whether another one is nearly as likely."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, False
        value = sequence_counts(text) @ self.weights + self.bias
        loss = (np.logaddexp(0, -self.codes * value) * self.trust).sum(1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best = int(loss.argmin())
        return self.languages[best], float(share[best]), len(share) > 1 and share[best] - np.sort(share)[-2] < CLEAR_LEAD


def fit_languages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang", per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from at most ``per_language`` documents of each language, none of them held out."""
    sample = training_texts(documents, documents, doc_id, text, language, per_language)
    return LanguageModel(sample["text"].tolist(), sample["label"].tolist())


def identify_languages(documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` of every whole text.

    There is one output row per input row, repeated rows and rows without an id
    included. Texts that are NULL or have no letter are ``und`` with score 0, and so
    is every text if there was no language to learn. Other columns are ignored.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value(x.as_py()) for x in batch.column(1)]
            columns = zip(*found) if found else ((), (), ())
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "lang_pred", "score", "ambiguous"]
            )

    return rows.mapInArrow(identify, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, ambiguous boolean")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the folder, by a model that learns from the documents not held out."""
    documents = read_table(spark, folder, "documents")
    found = identify_languages(documents, fit_languages(documents))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
