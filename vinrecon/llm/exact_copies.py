"""Find documents whose texts are equal up to white space, by looking them up in a minimal perfect hash.

The history is the distinct digests of earlier tables, each with the id of the row that won it and
how often it occurred. It is dealt into shards, and each shard becomes a minimal perfect hash: every
digest has a slot of its own, no slot is empty, and the slot holds the full digest, its winner and
its count. Every document is looked up first. A digest outside the history also lands on some slot,
so all 32 bytes are compared. Only documents without a match are grouped among themselves. What both
steps found goes into a hash of the same kind, which hands every row its group.

A table without a history is grouped as a whole. Its texts that occur more than once fill the hash.

A shard travels to its rows once per task, and rows come in batches, so memory doesn't depend on
the size of a group. A shard that many rows ask for is looked up in several tasks at a time.

Defined cases: a null text counts as empty; a null ``doc_id`` wins only over other nulls; of rows
that repeat both id and text one is kept. A text of the history keeps the winner it has there, even
if a new row has a smaller id. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.staging import staged
from .documents import NO_ID, solid_id, text_digest, text_key, true_id

ROWS_PER_SHARD = 2_000
# A shard is split once it has more than one in SHARE of all rows, so that at most SHARE shards are.
SHARE = 1_000


class PerfectHash:
    """Slots 0 .. n-1 for n distinct digests.

    Each level hashes the digests that are left into a bit table; those alone in their place get
    its bit, the others go on to the next level. A digest's slot is the number of bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.counts = [np.cumsum(bits, dtype=np.int64) for bits in levels]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        h = keys[:, 0] * np.uint64(2 * level + 1) ^ (keys[:, 1] + np.uint64(level))
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return ((h ^ (h >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys)
            at = cls._places(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; keys that were not built in get any slot, or -1."""
        found = np.full(len(keys), -1, np.int64)
        left, before = np.arange(len(keys)), 0
        for level, (bits, count) in enumerate(zip(self.levels, self.counts)):
            at = self._places(keys[left], level, len(bits))
            hit = bits[at]
            found[left[hit]] = before + count[at[hit]] - 1
            left, before = left[~hit], before + int(count[-1])
        return found


def _as_keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    keys = _as_keys(rows["digest"])
    table = PerfectHash.build(keys)
    slot = table.slots(keys)
    slots = np.empty((len(keys), 7), np.uint64)
    slots[slot, :4] = keys
    slots[slot, 4:] = np.stack([rows[c].to_numpy(np.int64) for c in ("keep_id", "keep_row", "group_size")], 1).view(np.uint64)
    sizes = np.array([len(bits) for bits in table.levels], np.int64)
    packed = np.packbits(np.concatenate(table.levels))
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "sizes": [sizes.tobytes()], "bits": [packed.tobytes()],
                         "slots": [slots.tobytes()]})


def _open_shard(row) -> tuple[PerfectHash, np.ndarray]:
    sizes = np.frombuffer(row.sizes, np.int64)
    bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), count=int(sizes.sum())).astype(bool)
    return PerfectHash(np.split(bits, np.cumsum(sizes)[:-1])), np.frombuffer(row.slots, np.uint64).reshape(-1, 7)


def _look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches sorted by shard and piece, each with its table ahead of its rows."""
    table = slots = at = None
    for batch in batches:
        for where, part in batch.groupby(["shard", "piece"], sort=False):
            if where != at:
                table = slots = None
            at = where
            if part["slots"].iloc[0] is not None:
                table, slots = _open_shard(part.iloc[0])
                part = part.iloc[1:]
            out = part[["doc_id", "text_key", "row", "digest"]].copy()
            found = np.zeros((len(part), 3), np.int64)
            if table is not None and len(part):
                keys = _as_keys(part["digest"])
                slot = table.slots(keys)
                same = (slot >= 0) & (slots[slot, :4] == keys).all(1)
                found[same] = slots[slot[same], 4:].view(np.int64)
            out["keep_id"], out["keep_row"], out["group_size"] = found.T
            yield out


def _in_hash(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with keep_id, keep_row and group_size from ``groups``, looked up by digest; 0 where it isn't there."""
    n_rows = rows.count()
    n_shards = max(1, -(-max(n_rows, groups.count()) // ROWS_PER_SHARD))
    shard = F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int").alias("shard")
    tables = staged(groups.select("*", shard).groupBy("shard").applyInPandas(
        _build_shard, "shard int, sizes binary, bits binary, slots binary"), "hash-tables")
    pieces = F.ceil(F.least(F.col("count") * SHARE / n_rows, F.col("count") / (2 * ROWS_PER_SHARD))).cast("int")
    busy = F.broadcast(staged(rows.groupBy(shard).count().select("shard", pieces.alias("pieces")).where("pieces > 1"), "busy-shards"))

    dealt = rows.select("*", shard).join(busy, "shard", "left").select(
        "shard", F.pmod("row", F.coalesce("pieces", F.lit(1))).cast("int").alias("piece"), "row", "doc_id", "text_key", "digest",
        *[F.lit(None).cast("binary").alias(c) for c in ("sizes", "bits", "slots")])
    copies = tables.join(busy, "shard", "left").select(
        "shard", F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1)).alias("piece"),
        *[F.lit(0).cast("long").alias(c) for c in ("row", "doc_id", "text_key")], F.lit(None).cast("binary").alias("digest"), "sizes", "bits", "slots")
    return dealt.unionByName(copies).repartition("shard", "piece").sortWithinPartitions("shard", "piece", F.col("slots").isNull()).mapInPandas(
        _look_up, "doc_id long, text_key long, row long, digest binary, keep_id long, keep_row long, group_size long")


def _grouped(rows: DataFrame) -> DataFrame:
    """(digest, keep_id, keep_row, group_size) of the texts that several of ``rows`` have."""
    first = F.min(F.struct((F.col("doc_id") == NO_ID).alias("unnamed"), "doc_id", "row"))
    return rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")).where("group_size > 1").select(
        "digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size")


def find_copies(documents: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """(doc_id, text_key, keep_id, group_size, kept, digest) for every row of ``documents``.

    With the ``history`` of earlier tables (see ``add_to_history``), rows whose text it has are
    dropped in favour of the row that won there, and ``group_size`` counts the earlier rows too.
    """
    rows = staged(documents.select(F.monotonically_increasing_id().alias("row"), solid_id(),
                                   text_key(F.col("text")).alias("text_key"),
                                   text_digest(F.col("text")).alias("digest")), "digests")
    if history is None:
        groups = _grouped(rows)
    else:
        past = history.select("digest", F.coalesce("keep_id", F.lit(NO_ID)).alias("keep_id"), F.lit(-1).cast("long").alias("keep_row"), "group_size")
        found = staged(_in_hash(rows, past), "looked-up")
        repeats = found.where("group_size > 0").groupBy("digest", "keep_id", "keep_row").agg(
            (F.max("group_size") + F.count("*")).alias("group_size"))
        groups = repeats.unionByName(_grouped(found.where("group_size = 0")))
    alone = F.col("group_size") == 0
    kept = alone | (F.col("row") == F.col("keep_row"))
    return _in_hash(rows, staged(groups, "groups")).select(
        true_id(), "text_key", F.nullif(F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")), F.lit(NO_ID)).alias("keep_id"),
        F.when(alone, 1).otherwise(F.col("group_size")).cast("long").alias("group_size"), kept.alias("kept"), "digest")


def add_to_history(found: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """(digest, keep_id, group_size) of every text so far, to be stored for the next table.

    ``found`` is what ``find_copies`` gave for the latest table and the ``history`` before it.
    """
    latest = found.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    return latest if history is None else latest.unionByName(history.join(latest, "digest", "left_anti"))
