"""Drop low-quality documents: fixed rules, then a classifier of hashed n-grams.

The classifier is a logistic regression on the shares of a text's word n-grams (one and two words)
and character n-grams (four bytes), each hashed into its own half of ``BUCKETS`` buckets. It learns
from at most ``SAMPLE_ROWS`` labelled documents, the first by a hash of their id. A part of them is
held out to turn scores into probabilities. Scoring reads whole texts in Arrow batches.

Defined cases: a null or empty text has no words and fails the rules; labels other than 0 and 1 are
ignored; if a class has no labels, only the rules decide; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import chunks, hash_words, join_texts, shingles, sums
from .documents import solid_id, true_id

BUCKETS = 1 << 14
SAMPLE_ROWS = 3_000
# A document stays if it is good with at least this probability.
KEEP_AT = 0.2
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8

_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _repeat_words(words: np.ndarray) -> int:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more in the text."""
    window = shingles(words, WINDOW)
    n = len(window)
    if n < 2:
        return 0
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(repeated)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def measure(texts) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The rules' counts of each text, and the buckets of all n-grams with each text's range in them."""
    text, starts, ends = join_texts(texts, b" " * 4)
    space = _SPACE[text]
    words, word_at, _ = hash_words(text, space)
    lo, hi = np.searchsorted(word_at, starts), np.searchsorted(word_at, ends)

    counts = pd.DataFrame({
        "n_words": hi - lo,
        "word_chars": sums(~space & ((text & 0xC0) != 0x80), starts, ends),
        "n_symbols": sums(_SYMBOL[text], starts, ends),
        "n_dup_lines": [_dup_lines(t) for t in texts],
        "n_repeat_words": [_repeat_words(words[a:b]) for a, b in zip(lo, hi)],
    }).astype(np.int64)

    half, shift = BUCKETS // 2, np.uint64(64 - (BUCKETS // 2).bit_length() + 1)
    bucket = lambda h: (h * _MIX >> shift).astype(np.int32)
    pairs = words + np.roll(words, -1) * np.uint64(3)
    chars = text.astype(np.uint64)
    grams = chars[:-3] | chars[1:-2] << np.uint64(8) | chars[2:-1] << np.uint64(16) | chars[3:] << np.uint64(24)
    ranges = np.stack([lo, hi, len(words) + lo, len(words) + np.maximum(hi - 1, lo),
                       2 * len(words) + starts, 2 * len(words) + np.maximum(ends - 3, starts)], 1)
    return counts, np.concatenate([bucket(words), bucket(pairs), half + bucket(grams)]), ranges


def _dup_lines(text) -> int:
    lines = [line for line in (text or "").encode().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def base_failed(counts: pd.DataFrame) -> pd.Series:
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


@dataclass(frozen=True)
class QualityModel:
    """Bucket weights, and the line that turns a score into a log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, buckets: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Probability of good quality. Each kind of n-gram counts by its mean weight."""
        weight = self.weights[buckets]
        raw = np.zeros(len(ranges))
        for a, b in ((0, 1), (2, 3), (4, 5)):
            raw += sums(weight, ranges[:, a], ranges[:, b]) / np.maximum(ranges[:, b] - ranges[:, a], 1)
        return _sigmoid(self.slope * raw + self.offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The training rows: each text's share of n-grams per bucket, as one array of fixed size."""
    for batch in chunks(batches):
        _, buckets, ranges = measure(batch["text"].tolist())
        shares = []
        for row in ranges:
            x = np.zeros(BUCKETS, np.float32)
            for a, b in row.reshape(3, 2):
                x += np.bincount(buckets[a:b], minlength=BUCKETS) / max(b - a, 1)
            at = np.flatnonzero(x).astype(np.uint16)
            shares.append((at.tobytes(), x[at].tobytes()))
        yield pd.DataFrame({"quality": batch["quality"], "at": [s[0] for s in shares], "share": [s[1] for s in shares]})


def train_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Learn from at most ``sample_rows`` labelled documents; None if a class has no labels."""
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # The classes differ in size, so half of the sample comes from each.
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id")).limit(sample_rows // 2) for q in (0, 1)]
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    rows = sample.select("doc_id", "quality", "text").mapInPandas(_shares, "quality int, at binary, share binary").toPandas()
    if rows["quality"].nunique() < 2:
        return None
    rows = rows.sort_values(["quality", "at"]).sample(frac=1, random_state=7)
    good = rows["quality"].to_numpy(np.float64)
    at = [np.frombuffer(x, np.uint16) for x in rows["at"]]
    starts = np.concatenate([[0], np.cumsum([len(x) for x in at])])
    at, share = np.concatenate(at), np.concatenate([np.frombuffer(x, np.float32) for x in rows["share"]])
    owner = np.repeat(np.arange(len(rows)), np.diff(starts))
    held = np.arange(len(rows)) % 5 == 0
    weights, offset, momentum = np.zeros(BUCKETS), 0.0, np.zeros(BUCKETS)
    for _ in range(300):
        error = np.where(held, 0, good - _sigmoid(sums(weights[at] * share, starts[:-1], starts[1:]) + offset)) / (~held).sum()
        momentum = 0.9 * momentum + np.bincount(at, share * error[owner], BUCKETS) - 1e-6 * weights
        weights, offset = weights + 200 * momentum, offset + error.sum()
    raw = sums(weights[at] * share, starts[:-1], starts[1:])
    slope, offset = _calibrate(raw[held], good[held])
    return QualityModel(weights.astype(np.float32), slope, offset)


def _calibrate(raw: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits held-out scores, by Newton's method.

    The labels are softened as if one more document of each class had been seen.
    """
    goal = np.where(good == 1, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    x, fit = np.stack([(raw - raw.mean()) / (raw.std() or 1), np.ones(len(raw))], 1), np.zeros(2)
    for _ in range(50):
        p = _sigmoid(x @ fit)
        fit += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (goal - p) - 1e-3 * fit)
    slope = fit[0] / (raw.std() or 1)
    return float(slope), float(fit[1] - slope * raw.mean())


def judge_texts(texts: pd.DataFrame, model: QualityModel | None, keep_at: float) -> pd.DataFrame:
    counts, buckets, ranges = measure(texts["text"].tolist())
    out = pd.concat([texts.drop(columns="text"), counts], axis=1)
    out["base_failed"] = base_failed(counts)
    out["p_good"] = 1.0 if model is None else model.score(buckets, ranges)
    out["kept"] = ~out["base_failed"] & (out["p_good"] >= keep_at)
    return out


def judge_quality(documents: DataFrame, model: QualityModel | None, keep_at: float = KEEP_AT) -> DataFrame:
    """The counts, the rules' verdict, the probability of good quality and the verdict of each row."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in chunks(batches):
            yield judge_texts(batch, shared.value, keep_at)

    judged = documents.select(solid_id(), "text").mapInPandas(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, p_good double, kept boolean")
    return judged.withColumn("doc_id", true_id())


def keep_good(documents: DataFrame, model: QualityModel | None, keep_at: float = KEEP_AT) -> DataFrame:
    """The rows of ``documents`` that stay, as they are."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pd.DataFrame({"text": batch.column("text").to_pylist()}, dtype=object)
            kept = [judge_texts(part, shared.value, keep_at)["kept"] for part in chunks([texts])]
            if kept:
                yield batch.filter(pa.array(pd.concat(kept), pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
