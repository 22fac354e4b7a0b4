"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its byte n-grams, which share a
fixed number of hash buckets; a linear softmax over that average gives the
language. Both layers are trained by stochastic gradient descent on a bounded
sample of labelled rows of each language. Scores are calibrated on sample rows kept out of the
training, and texts whose score stays below a floor are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from winprob.llm.windows import text_slices
from winprob.session import table_path

LANGUAGE_ROWS = 750  # labelled rows of each language that the model is fitted on
BUCKET_BITS = 12
DIMENSIONS = 16
GRAMS = (2, 3, 4)
LEAST_SCORE = 0.5    # a calibrated score below this is more often wrong than right
UNDETERMINED = "und"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def subword_counts(column: pa.Array) -> Iterator[tuple[np.ndarray, bool]]:
    """Bucket counts of each whole text, and whether it has a letter."""
    row = 0
    for first, data, bounds in text_slices(column):
        codes, grams = _LOWER[data], []
        for n in range(1, max(GRAMS) + 1):
            code = codes if n == 1 else (code[:-1] << np.uint32(8)) | codes[n - 1:]
            if n in GRAMS:
                hashed = (code ^ np.uint32(n * 0x01000193)) * np.uint32(0x9E3779B1)
                grams.append((n, (hashed >> np.uint32(32 - BUCKET_BITS)).astype(np.uint16)))
        ascii_letters = np.r_[0, np.cumsum(_LETTER[data])][bounds]
        for i, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
            found = [g[begin:max(begin, end - n + 1)] for n, g in grams]
            letter = ascii_letters[i + 1] > ascii_letters[i]
            if not letter and end > begin:
                letter = any(map(str.isalpha, column[row].as_py()))
            yield np.bincount(np.concatenate(found), minlength=1 << BUCKET_BITS), letter
            row += 1


@dataclass
class LanguageModel:
    """Per-bucket logits (embedding times output layer), already calibrated."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return _softmax(shares @ self.logits + self.bias)


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(axis=-1, keepdims=True))
    return z / z.sum(axis=-1, keepdims=True)


def fit_language_model(shares: np.ndarray, langs: list[str], epochs: int = 30,
                       batch: int = 64, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit on rows of bucket shares; every fifth row only calibrates the scores."""
    names = sorted(set(langs))
    rng = np.random.default_rng(seed)
    target = np.searchsorted(names, langs)
    scale = np.float32(np.sqrt(1 << BUCKET_BITS))  # shares are tiny; this evens the step size
    x = shares.astype(np.float32) * scale
    order = rng.permutation(len(x))
    kept, train = (order[::5], np.delete(order, np.s_[::5])) if len(x) >= 50 else (order, order)
    embed = rng.normal(0, 0.3, (x.shape[1], DIMENSIONS)).astype(np.float32)
    out, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        rng.shuffle(train)
        for at in (train[i:i + batch] for i in range(0, len(train), batch)):
            hidden = x[at] @ embed
            error = _softmax(hidden @ out + bias)
            error[np.arange(len(at)), target[at]] -= 1
            error /= len(at)
            pull = x[at].T @ (error @ out.T)
            out -= step * hidden.T @ error
            bias -= step * error.sum(0)
            embed -= step * pull
    logits, bias = embed @ out * scale, bias.astype(np.float64)
    # One temperature for all scores: the one under which the kept rows are most likely.
    raw, rows = shares[kept] @ logits + bias, np.arange(len(kept))
    heats = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(raw / t)[rows, target[kept]] + 1e-12).mean() for t in heats]
    heat = heats[int(np.argmin(loss))]
    return LanguageModel(names, logits / heat, bias / heat)


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / max(1, counts.sum())


def learn_languages(labelled: DataFrame, rows: int = LANGUAGE_ROWS) -> LanguageModel | None:
    """Fit on about ``rows`` rows of (doc_id, text, lang) per language, chosen by a hash of doc_id.

    A language with fewer rows is learnt from all of them. Rows with a null
    doc_id, text or lang are left out. None if nothing is left.
    """
    labelled = labelled.select("doc_id", "text", "lang").dropna()
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) / (1 << 31)  # even between 0 and 1

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [c.astype("<u4").tobytes() for c, _ in subword_counts(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], names=["lang", "counts"])

    # One row per language, so broadcasting them is safe.
    sample = (labelled.join(F.broadcast(sizes), "lang").where(place * F.col("n") < rows)
              .select("lang", "text").mapInArrow(counts, "lang string, counts binary").toArrow())
    if not sample.num_rows:
        return None
    # Rows arrive in no fixed order; sorting makes the fit repeatable.
    got = sorted(zip(sample["lang"].to_pylist(), sample["counts"].to_pylist()))
    del sample
    shares = np.empty((len(got), 1 << BUCKET_BITS), np.float32)
    for row, (_, c) in zip(shares, got):
        row[:] = _shares(np.frombuffer(c, "<u4"))
    return fit_language_model(shares, [lang for lang, _ in got])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred, score and accepted to (doc_id, text, ...) by the whole text.

    Texts that are null or have no letter are ``und`` with score 0. A row is
    accepted if its calibrated score reaches LEAST_SCORE. Other columns stay;
    of columns that already have one of the new names, the new ones remain.
    """
    added = ["lang_pred", "score", "accepted"]
    docs = docs.drop(*added)
    text_at = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for counts, letter in subword_counts(batch.column(text_at)):
                if model is None or not letter:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                p = model.probabilities(_shares(counts))
                langs.append(model.languages[int(p.argmax())])
                scores.append(float(min(1.0, p.max())))
            accepted = [s >= LEAST_SCORE for s in scores]
            yield pa.record_batch([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                   pa.array(accepted, pa.bool_())], names=[*batch.schema.names, *added])

    schema = StructType(list(docs.schema)).add("lang_pred", "string").add("score", "double").add(
        "accepted", "boolean")
    return docs.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from those that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted"))
