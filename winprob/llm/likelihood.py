"""Document scores from a language model that sees both sides of every word.

A small network reads the two words on either side of a place and says how much
likelier a word is there than elsewhere. It learns this from every place of every
text, by telling the word that stands there from words that stand at other places.
With the word's frequency in the whole corpus, its answer gives the log
probability of the word. A document's score is its masked pseudo-likelihood: the
sum of these, each word predicted from its neighbours.

Words are known by hashed slots, whose number grows with the corpus. Texts are
learnt where they lie: every task trains the same first network on its own texts,
and each word's vectors are then averaged, weighted by its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winprob.llm.windows import span_hashes, text_slices, word_spans
from winprob.session import table_path

NEAR = 2                   # words seen on either side
SIZE = 16                  # of a word's vectors
OTHERS = 1                 # words from other places that each word is told from
BATCH = 2048
RATE = 0.2
LEARNER_BYTES = 1 << 26    # text a task learns from at least, so that its vectors are small against it
SLOT_BITS = (12, 18)       # least and most; 2 ** 18 slots take 50 MB in every task

LEFT, RIGHT, CENTRE = range(3)


@dataclass
class WindowModel:
    """Three vectors and the number of occurrences of every slot; the last slot is the edge of a text."""

    vectors: np.ndarray
    counts: np.ndarray

    @classmethod
    def new(cls, bits: int) -> "WindowModel":
        vectors = np.random.default_rng(5).normal(0, 0.3, (3, (1 << bits) + 1, SIZE)).astype(np.float32)
        vectors[CENTRE] = 0
        return cls(vectors, np.zeros((1 << bits) + 1, np.int64))

    def places(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (slots, at, bounds) for runs of texts: word i stands at slots[at[i]], edges between texts."""
        edge = len(self.counts) - 1
        for _, data, bounds in text_slices(column):
            starts, ends, words = word_spans(data, bounds)
            text = np.repeat(np.arange(1, len(words)), np.diff(words))
            at = np.arange(len(starts)) + NEAR * text
            slots = np.full(len(starts) + NEAR * len(words), edge)
            slots[at] = (span_hashes(data, starts, ends) % np.uint64(edge)).astype(np.int64)
            yield slots, at, words

    def neighbours(self, slots: np.ndarray, at: np.ndarray) -> list[tuple[int, np.ndarray]]:
        return [(side, slots[at + step * way]) for side, way in ((LEFT, -1), (RIGHT, 1)) for step in range(1, NEAR + 1)]

    def hidden(self, near: list[tuple[int, np.ndarray]]) -> np.ndarray:
        return np.tanh(sum(self.vectors[side][slots] for side, slots in near))

    def learn(self, slots: np.ndarray, at: np.ndarray, rng: np.random.Generator) -> None:
        """One step of gradient descent for every BATCH places, in random order."""
        self.counts += np.bincount(slots, minlength=len(self.counts))
        order = rng.permutation(at)
        for i in range(0, len(order), BATCH):
            here = order[i:i + BATCH]
            near = self.neighbours(slots, here)
            hidden = self.hidden(near)
            back = np.zeros_like(hidden)
            words, pulls = [], []
            for k in range(OTHERS + 1):
                word = slots[here] if k == 0 else slots[at[rng.integers(0, len(at), len(here))]]
                vector = self.vectors[CENTRE][word]
                odds = np.einsum("ij,ij->i", vector, hidden) - np.float32(np.log(OTHERS))
                error = (np.float32(k == 0) - 1 / (1 + np.exp(-odds)))[:, None]
                back += error * vector
                words.append(word)
                pulls.append(error * hidden)
            self._move(CENTRE, np.concatenate(words), np.concatenate(pulls))
            back *= 1 - hidden * hidden
            for side in (LEFT, RIGHT):
                seen = [s for where, s in near if where == side]
                self._move(side, np.concatenate(seen), np.tile(back, (len(seen), 1)))

    def _move(self, side: int, slots: np.ndarray, pulls: np.ndarray) -> None:
        """Move vectors along the sum of their pulls, less than in proportion for words met often."""
        order = np.argsort(slots)
        slots = slots[order]
        first = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]])
        met = np.diff(np.append(first, len(slots)))
        self.vectors[side][slots[first]] += (
            np.add.reduceat(pulls[order], first) * (RATE / np.sqrt(met))[:, None].astype(np.float32))

    def log_probabilities(self, slots: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Of every word, given its neighbours. Words of a slot that was never met count as met once."""
        frequency = np.log(np.maximum(self.counts, 1) / max(1, self.counts[:-1].sum()))
        out = np.zeros(len(at))
        for i in range(0, len(at), 1 << 15):
            here = at[i:i + (1 << 15)]
            word = slots[here]
            ratio = np.einsum("ij,ij->i", self.vectors[CENTRE][word], self.hidden(self.neighbours(slots, here)))
            out[i:i + len(here)] = np.minimum(0, ratio + frequency[word])
        return out


def slot_bits(size: int) -> int:
    """Slots for a corpus of so many bytes: the number of distinct words grows with about its root."""
    return int(np.clip(np.ceil(np.log2(4 * max(1, size) ** 0.5)), *SLOT_BITS))


def train_window_model(docs: DataFrame, passes: int = 1) -> WindowModel:
    """Learn from all texts, each gone through ``passes`` times.

    Null texts and texts without words teach nothing; repeated rows count as
    often as they occur.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = slot_bits(size)
    columns = [f"v{i}" for i in range(3 * SIZE)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rng = WindowModel.new(bits), np.random.default_rng(7)
        for batch in batches:
            for slots, at, _ in model.places(batch.column(0)):
                for _ in range(passes if len(at) else 0):
                    model.learn(slots, at, rng)
        met = np.flatnonzero(model.counts)
        weighted = model.vectors[:, met] * model.counts[met][:, None].astype(np.float32)
        yield pa.record_batch([pa.array(met), pa.array(model.counts[met]),
                               *[pa.array(v) for side in weighted for v in np.ascontiguousarray(side.T)]],
                              names=["slot", "n", *columns])

    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, size // LEARNER_BYTES)
    learnt = (docs.select("text").coalesce(tasks)
              .mapInArrow(learn, ", ".join(["slot long", "n long", *[f"{c} float" for c in columns]]))
              .groupBy("slot").agg(F.sum("n").alias("n"), *[(F.sum(c) / F.sum("n")).cast("float").alias(c) for c in columns])
              .toArrow())  # one row per slot at most
    model = WindowModel.new(bits)
    slots = learnt["slot"].to_numpy()
    model.counts[slots] = learnt["n"].to_numpy() // passes
    for i, c in enumerate(columns):
        model.vectors[i // SIZE, slots, i % SIZE] = learnt[c].to_numpy()
    return model


def score_documents(docs: DataFrame, model: WindowModel) -> DataFrame:
    """doc_id, words, log_likelihood and its mean per word for every whole text.

    Texts that are null or have no words score 0 with a null mean. Repeated
    rows have a result each.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, totals = [np.zeros(0, np.int64)], [np.zeros(0)]
            for slots, at, bounds in model.places(batch.column(1)):
                total = np.r_[0, np.cumsum(model.log_probabilities(slots, at))]
                words.append(np.diff(bounds))
                totals.append(total[bounds[1:]] - total[bounds[:-1]])
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(words).astype(np.int64)),
                                   pa.array(np.concatenate(totals))], names=["doc_id", "words", "log_likelihood"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, words long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood",
                             F.when(F.col("words") > 0, F.col("log_likelihood") / F.col("words")))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the whole corpus."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return score_documents(docs, train_window_model(docs))
