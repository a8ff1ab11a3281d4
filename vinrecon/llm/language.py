"""Identify the language of texts with a small bidirectional recurrent network over bytes.

Texts are read whole, in windows of ``WINDOW`` bytes. A gated recurrent unit runs over each window in
either direction, every position gets a probability per language, and a document's are the mean over
its positions. The network is trained here by backpropagation through time, on at most
``SAMPLE_ROWS`` documents of each language and ``SAMPLE_WINDOWS`` windows of each document.

Defined cases: texts that are null or have no letter are ``und`` with score 0; rows without a
language or an id teach nothing; with no teaching rows at all every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .arrays import chunks, join_texts
from .documents import solid_id, true_id

WINDOW = 64
HIDDEN = 8
SAMPLE_ROWS = 1_024
SAMPLE_WINDOWS = 4
STEPS = 500
# Windows that run together; a longer text takes several turns.
AT_ONCE = 4_096
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Direction:
    """One gated recurrent unit; ``inputs`` holds each byte's part of the gates, ``past`` the state's."""

    inputs: np.ndarray
    past: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator, hidden: int) -> Direction:
        return cls(rng.normal(0, 0.3, (3 * hidden, 256)).astype("f4"), rng.normal(0, 0.3, (3 * hidden, hidden)).astype("f4"))

    def run(self, steps: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each of ``steps`` (time, texts), and what ``learn`` needs if ``keep``."""
        h = self.past.shape[1]
        state = np.zeros((h, steps.shape[1]), "f4")
        states, kept = np.empty((len(steps), *state.shape), "f4"), []
        for t, now in enumerate(steps):
            seen, old = self.inputs.take(now, 1), self.past @ state
            gates = _sigmoid(seen[: 2 * h] + old[: 2 * h])
            update, reset = gates[:h], gates[h:]
            new = np.tanh(seen[2 * h :] + reset * old[2 * h :])
            if keep:
                kept.append((state, old[2 * h :], update, reset, new))
            state = new + update * (state - new)
            states[t] = state
        return states, kept

    def learn(self, steps: np.ndarray, kept: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``inputs`` and ``past`` for the ``errors`` of the states."""
        later, past, at_inputs = 0.0, np.zeros_like(self.past), []
        for (state, old, update, reset, new), error in zip(reversed(kept), errors[::-1]):
            error = error + later
            d_new = error * (1 - update) * (1 - new * new)
            d_gates = [error * (state - new) * update * (1 - update), d_new * old * reset * (1 - reset)]
            at_inputs.append(np.concatenate([*d_gates, d_new]))
            d_old = np.concatenate([*d_gates, d_new * reset])
            past += d_old @ state.T
            later = error * update + self.past.T @ d_old
        at = np.stack(at_inputs[::-1], 1).reshape(len(self.inputs), -1)
        return [np.stack([np.bincount(steps.ravel(), row, 256) for row in at]).astype("f4"), past]


@dataclass
class LanguageModel:
    languages: list[str]
    ahead: Direction
    back: Direction
    out: np.ndarray
    bias: np.ndarray

    def probabilities(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        """(languages, texts) for the states of one position."""
        scores = self.out @ np.concatenate([ahead, back]) + self.bias
        scores = np.exp(scores - scores.max(0))
        return scores / scores.sum(0)

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's most probable language (its place in ``languages``) and that probability."""
        text, starts, ends = join_texts(texts, bytes(WINDOW))
        n_windows = -(-(ends - starts) // WINDOW)
        owner = np.repeat(np.arange(len(texts)), n_windows)
        first = np.cumsum(n_windows) - n_windows
        at = starts[owner] + (np.arange(len(owner)) - first[owner]) * WINDOW
        left = ends[owner] - at
        total = np.zeros((len(self.languages), len(owner)))
        for a in range(0, len(owner), AT_ONCE):
            part = slice(a, a + AT_ONCE)
            steps = text[at[part] + np.arange(WINDOW)[:, None]]
            ahead, back = self.ahead.run(steps)[0], self.back.run(steps[::-1])[0][::-1]
            for t in range(WINDOW):
                total[:, part] += self.probabilities(ahead[t], back[t]) * (left[part] > t)
        pooled = np.stack([np.bincount(owner, row, len(texts)) for row in total]) / np.maximum(ends - starts, 1)
        return pooled.argmax(0), np.minimum(pooled.max(0), 1)


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = STEPS, seed: int = 3) -> LanguageModel:
    """Train on ``windows`` (texts, WINDOW) of bytes; every position is to name the text's language."""
    rng = np.random.default_rng(seed)
    model = LanguageModel(languages, Direction.new(rng, HIDDEN), Direction.new(rng, HIDDEN),
                          rng.normal(0, 0.3, (len(languages), 2 * HIDDEN)).astype("f4"), np.zeros((len(languages), 1), "f4"))
    weights = [model.ahead.inputs, model.ahead.past, model.back.inputs, model.back.past, model.out, model.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), 256)
        x, goal = windows[pick].T, np.eye(len(languages), dtype="f4")[labels[pick]].T
        (ahead, kept_ahead), (back, kept_back) = model.ahead.run(x, True), model.back.run(x[::-1], True)
        back = back[::-1]
        error = np.stack([model.probabilities(a, b) for a, b in zip(ahead, back)]) - goal
        error /= x.size
        to_states = model.out.T @ error
        states = np.concatenate([ahead, back], 1)
        gradients = [*model.ahead.learn(x, kept_ahead, to_states[:, :HIDDEN]),
                     *model.back.learn(x[::-1], kept_back, to_states[::-1, HIDDEN:]),
                     np.einsum("tkn,thn->kh", error, states), error.sum((0, 2))[:, None]]
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, mean, square in zip(weights, gradients, means, squares):  # Adam
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows spread evenly over each text, padded with zero bytes."""
    for batch in chunks(batches):
        out = []
        for lang, text in zip(batch["lang"], batch["text"]):
            data = text.encode()
            for at in np.linspace(0, max(len(data) - WINDOW, 0), SAMPLE_WINDOWS).astype(int):
                out.append((lang, data[at : at + WINDOW].ljust(WINDOW, b"\0")))
        yield pd.DataFrame(out, columns=["lang", "window"])


def train_languages(documents: DataFrame) -> LanguageModel | None:
    """Learn from ``documents`` (doc_id, text, lang): of each language those first by a hash of the id."""
    mark = F.xxhash64("doc_id")
    parts = 64  # a language's rows are ranked in so many parts, not in one task
    known = documents.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & (F.length("text") > 0))
    place = F.row_number().over(Window.partitionBy("lang", F.pmod(mark, F.lit(parts))).orderBy(mark))
    chosen = known.select("doc_id", "lang").withColumn("place", place).where(F.col("place") <= SAMPLE_ROWS // parts)
    sample = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = sample.select("lang", "text").mapInPandas(_windows, "lang string, window binary").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["lang", "window"])
    languages = sorted(rows["lang"].unique())
    labels = rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    return fit(np.frombuffer(b"".join(rows["window"]), np.uint8).reshape(-1, WINDOW), labels, languages)


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from its text alone."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in chunks(batches):
            texts = batch["text"].tolist()
            has_letter = np.array([isinstance(t, str) and any(map(str.isalpha, t)) for t in texts], bool)
            batch = batch[["doc_id"]].assign(lang_pred=UNKNOWN, score=0.0)
            if shared.value is not None and has_letter.any():
                best, score = shared.value.predict([t if ok else None for t, ok in zip(texts, has_letter)])
                batch["lang_pred"] = np.where(has_letter, np.array(shared.value.languages, object)[best], UNKNOWN)
                batch["score"] = np.where(has_letter, score, 0.0)
            yield batch

    return documents.select(solid_id(), "text").mapInPandas(
        identify, "doc_id long, lang_pred string, score double").withColumn("doc_id", true_id())


def is_held_out(doc_id: Column) -> Column:
    """A third of the ids, whose languages are only for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
