"""Find all texts whose five-word shingles have a Jaccard similarity of at least 0.8.

Documents with the same shingles form a class and are compared once. MinHash bands bring together
classes that may be similar. Their MinHash values are then compared a few at a time, and a pair is
dropped as soon as the probability that it reaches the threshold, given the matches so far, falls
below ``TOLERANCE``. What survives is split into connected families, and in a family every pair is
verified on its shingles.

Pairs are compared inside tasks and never become rows: a task gets two blocks of at most about
``BLOCK`` classes, however many share a band or a family, and gives sums and one edge per class.

Defined cases: words are runs of anything but white space; a text of fewer than five words is one
shingle; texts without words are similar to nothing; ids may repeat; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.staging import staged
from .arrays import chunks, groups, hash_words, join_texts, shingles
from .documents import NO_ID, solid_id, text_key, true_id

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold shares no band with a probability of (1 - 0.8 ** 4) ** 28, or 4e-7.
BANDS, BAND_ROWS = 28, 4
TOLERANCE = 1e-6
STEP = 16
BLOCK = 512

_HASHES = BANDS * BAND_ROWS
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def shingle_sets(texts) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, in order."""
    text, starts, ends = join_texts(texts, b"\n")
    words, word_at, _ = hash_words(text, _SPACE[text])
    every = shingles(words, SHINGLE_WORDS)
    found = []
    for a, b in zip(np.searchsorted(word_at, starts), np.searchsorted(word_at, ends)):
        whole = shingles(words[a:b], b - a) if 0 < b - a < SHINGLE_WORDS else every[a : max(b - SHINGLE_WORDS + 1, a)]
        found.append(np.unique(whole))
    return found


def _digest(one: np.ndarray) -> bytes:
    return hashlib.blake2b(one.tobytes(), digest_size=16).digest()


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """(sets, hashes) of 32-bit MinHash values; no set may be empty."""
    rng = np.random.default_rng(5)
    salts, factors = rng.integers(0, 2**32, (2, _HASHES), dtype=np.uint32)
    shingle = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((_HASHES, len(sets)), np.uint32)
    for i in range(_HASHES):
        h = (shingle ^ salts[i]) * (factors[i] | np.uint32(1))
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        h ^= h >> np.uint32(13)
        out[i] = np.minimum.reduceat(h, starts)
    return out.T


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in chunks(batches):
        sets = shingle_sets(batch["text"].tolist())
        some = np.array([len(s) > 0 for s in sets], bool)
        out = batch[["row", "doc_id", "text_key"]].assign(shingles=[_digest(s) if len(s) else None for s in sets], bands=None, sketch=None)
        if some.any():
            values = min_hashes([s for s in sets if len(s)])
            bands = shingles_of_rows(values.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64))
            out.loc[some, "bands"] = pd.Series(list(bands.view(np.int64)), index=out.index[some])
            out.loc[some, "sketch"] = pd.Series([v.tobytes() for v in values.astype(np.uint16)], index=out.index[some])
        yield out


def shingles_of_rows(values: np.ndarray) -> np.ndarray:
    """One hash for each band of MinHash values, different for equal values in different bands."""
    flat = values.reshape(-1, BAND_ROWS)
    place = np.tile(np.arange(BANDS, dtype=np.uint64), len(values))
    columns = np.concatenate([place[:, None], flat], 1)
    return shingles(columns.ravel(), BAND_ROWS + 1)[:: BAND_ROWS + 1].reshape(-1, BANDS)


def least_matches(similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> np.ndarray:
    """For each number of compared values, the fewest matches with which a pair stays in.

    The similarity is taken as evenly spread before the first comparison.
    """
    grid = (np.arange(2_000) + 0.5) / 2_000
    least = np.zeros(_HASHES + 1, np.int64)
    for n in range(1, _HASHES + 1):
        m = np.arange(n + 1)[:, None]
        likely = m * np.log(grid) + (n - m) * np.log1p(-grid)
        likely = np.exp(likely - likely.max(1, keepdims=True))
        reaches = likely[:, grid >= similarity].sum(1) / likely.sum(1)
        least[n] = np.argmax(reaches >= tolerance)
    return least


def in_blocks(members: DataFrame, key: str, count: str) -> DataFrame:
    """``members`` dealt so that all pairs of a ``key`` meet in some (key, low, high), each pair once.

    A key with more than ``BLOCK`` members is split into blocks, and every two blocks get a task.
    ``side`` tells the blocks apart: a pair counts if its sides differ, or if low equals high.
    """
    blocks = F.ceil(F.col(count) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("row"), blocks).cast("int")
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).withColumn(
        "side", F.col("own") == F.col("low")).drop("own", "other").repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def _pairs(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    if group["low"].iloc[0] == group["high"].iloc[0]:
        return np.triu_indices(len(group), 1)
    side = group["side"].to_numpy(bool)
    a, b = np.flatnonzero(side), np.flatnonzero(~side)
    return np.repeat(a, len(b)), np.tile(b, len(a))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member connected to each of ``n`` members by the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """An edge from each class to the first class that it may be similar to, directly or through others."""
    least = least_matches()
    for group in groups(batches, ["band", "low", "high"]):
        sketch = np.frombuffer(b"".join(group["sketch"]), np.uint16).reshape(len(group), -1)
        a, b = _pairs(group)
        matches = np.zeros(len(a), np.int64)
        for start in range(0, _HASHES, STEP):
            part = slice(start, start + STEP)
            matches += (sketch[a, part] == sketch[b, part]).sum(1)
            stay = matches >= least[min(start + STEP, _HASHES)]
            a, b, matches = a[stay], b[stay], matches[stay]
        if len(a):
            row, root = group["row"].to_numpy(), _roots(len(group), a, b)
            moved = root != np.arange(len(row))
            yield pd.DataFrame({"src": row[moved], "dst": row[root[moved]]})


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each class of a block pair, how many documents are similar to it, and one edge."""
    for group in groups(batches, ["family", "low", "high"]):
        sets = [np.frombuffer(x, np.uint64) for x in group["set"]]
        sizes = np.array(list(map(len, sets)))
        _, place = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(place, kind="stable")
        place, owner = place[order], owner[order]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(place[-1]) + 1, 4_096):  # some shingles at a time
            a, b = np.searchsorted(place, [start, start + 4_096])
            has = np.zeros((len(sets), 4_096), np.float32)
            has[owner[a:b], place[a:b] - start] = 1
            shared += has @ has.T
        similar = shared >= SIMILARITY * (sizes[:, None] + sizes - shared) - 1e-3
        np.fill_diagonal(similar, False)
        if group["low"].iloc[0] != group["high"].iloc[0]:
            side = group["side"].to_numpy(bool)
            similar &= side[:, None] != side
        row, root = group["row"].to_numpy(), _roots(len(sets), *np.nonzero(np.triu(similar)))
        yield pd.DataFrame({"row": row, "links": similar @ group["copies"].to_numpy(np.int64), "root": row[root]})


def _attach_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each class's shingles from the text of one of its documents."""
    for batch in chunks(batches):
        sets = shingle_sets(batch.pop("text").tolist())
        same = [len(s) > 0 and _digest(s) == want for s, want in zip(sets, batch["shingles"])]
        yield batch.drop(columns="shingles").assign(set=[s.tobytes() for s in sets])[same]


def find_similar(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, group_id, links, kept) for every row of ``documents``.

    ``group_id`` is the smallest ``doc_id`` among the documents connected by links, ``links`` the
    number of other documents that are similar, equal ones included. One row of each group is kept.
    """
    texts = documents.select(solid_id(), "text")
    sketched = staged(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_key(F.col("text")).alias("text_key"), "text").mapInPandas(
        _sketch, "row long, doc_id long, text_key long, shingles binary, bands array<long>, sketch binary"), "sketches")
    first = F.min(F.struct((F.col("doc_id") == NO_ID).alias("unnamed"), "doc_id", "row"))
    classes = staged(sketched.where("shingles is not null").groupBy("shingles").agg(
        F.count("*").alias("copies"), first.alias("first")).select("shingles", "copies", "first.doc_id", "first.row"), "classes")

    # Bands with the same members would bring the same pairs together, so one of them is enough.
    banded = sketched.join(classes.select("row"), "row", "left_semi").select("row", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("row")).alias("who"))
    shared = shared.where("members > 1").groupBy("who", "members").agg(F.min("band").alias("band"))
    members = banded.join(shared.select("band", "members"), "band").join(sketched.select("row", "sketch"), "row")
    edges = in_blocks(members, "band", "members").mapInPandas(_likely, "src long, dst long")

    families = staged(connected_components(classes.select(F.col("row").alias("node")), edges).select(
        F.col("node").alias("row"), F.col("component").alias("family")), "families")
    large = families.groupBy("family").agg(F.count("*").alias("members")).where("members > 1")
    compared = families.join(large, "family").join(classes, "row")
    sets = texts.join(compared, "doc_id").select(
        "row", "family", "members", "copies", "shingles", "text").mapInPandas(
        _attach_sets, "row long, family long, members long, copies long, set binary").dropDuplicates(["row"])
    verified = staged(in_blocks(sets, "family", "members").mapInPandas(_verified, "row long, links long, root long"), "links")

    grouped = connected_components(classes.select(F.col("row").alias("node")), verified.select(
        F.col("row").alias("src"), F.col("root").alias("dst"))).withColumnRenamed("node", "row")
    links = verified.groupBy("row").agg(F.sum("links").alias("links"))
    found = classes.join(grouped, "row").join(links, "row", "left")
    best = found.groupBy("component").agg(F.min(F.struct((F.col("doc_id") == NO_ID).alias("unnamed"), "doc_id", "row")).alias("best"))
    found = found.join(best, "component").select("shingles", "copies", F.coalesce("links", F.lit(0)).alias("links"), "best")
    return sketched.join(found, "shingles", "left").select(
        true_id(), "text_key", F.nullif(F.coalesce("best.doc_id", "doc_id"), F.lit(NO_ID)).alias("group_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("links"),
        F.coalesce(F.col("row") == F.col("best.row"), F.lit(True)).alias("kept"))
