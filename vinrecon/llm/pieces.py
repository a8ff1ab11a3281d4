"""Encode texts into the pieces of a SentencePiece BPE vocabulary, and decode them.

Spaces become marks, and the text is cut into marked words, which no piece crosses. Each batch
encodes its distinct words once. Sorted, they form a trie that is walked depth first: the forward
pass over a word starts from the states of the prefix it shares with the word before.

The forward pass is Viterbi over the vocabulary with transitions instead of piece scores: two
pieces may follow each other only if merging their joined text gives just these two. A word's BPE
encoding is the one path on which every pair may, so each prefix has a single surviving state and
the result is exactly what the merges give.

Defined cases: null and empty texts have no pieces and decode to an empty text; characters outside
the vocabulary become byte pieces; a text's own U+2581 decodes to a space, as the format has it.
Repeated rows each give a row. A long word costs time in proportion to its length, and a long text
is encoded alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .arrays import chunks
from .documents import solid_id, true_id

MARK = "▁"
# Words, and pairs of pieces, that a worker remembers between batches.
REMEMBERED = 1_000_000
# Characters of text encoded at a time: the more words are sorted together, the longer the prefixes they share.
ENCODED_CHARS = 1 << 20
_WORDS = re.compile(f"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n+")


class Pieces:
    """A BPE vocabulary with byte pieces, read from a SentencePiece model file."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.ids = {names[i]: i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.scores = {name: model.get_score(i) for name, i in self.ids.items()}
        if len(self.bytes) != 256 or any(_WORDS.fullmatch(name) is None for name in self.ids):
            raise ValueError(f"{model_file} lacks byte pieces, or has pieces that cross words")
        text_of = {i: bytes([b]) for b, i in self.bytes.items()} | {i: name.replace(MARK, " ").encode() for name, i in self.ids.items()}
        self.texts = [text_of.get(i, b"") for i in ids]
        self.codes = {name: self._code(name) for name in self.ids}
        self.words: dict[str, bytes] = {}
        self._forget_pairs()

    def merge(self, text: str) -> list[str]:
        """BPE by its definition: join the best-scored neighbours, the first of equals, while any is a piece."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _forget_pairs(self) -> None:
        # A state is (its piece's length and code, the piece, the states known to follow it by their piece).
        self.states: dict[str, tuple[int, bytes, str, dict]] = {"": (0, b"", "", {})}
        self.n_pairs = 0

    def _follow(self, last: tuple[int, bytes, str, dict], piece: str) -> tuple[int, bytes, str, dict] | None:
        """The state of ``piece`` if it may follow that of ``last``, else None; remembered in ``last``."""
        found = None
        if (piece in self.codes or len(piece) == 1) and self.merge(last[2] + piece) == [x for x in (last[2], piece) if x]:
            if piece not in self.states:
                self.states[piece] = (len(piece), self.codes.get(piece) or self._code(piece), piece, {})
            found = self.states[piece]
        last[3][piece] = found
        self.n_pairs += 1
        return found

    def _code(self, piece: str) -> bytes:
        """The piece's id as a 32-bit integer, or those of its bytes."""
        ids = [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return np.array(ids, np.int32).tobytes()

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Each word's piece ids as 32-bit integers. ``words`` are sorted and distinct."""
        found, last = {}, ""
        states = [self.states[""]]  # the piece that ends the encoding of the first i characters
        for word in words:
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, -1, -1):
                    before, piece = states[start], word[start:end]
                    try:
                        state = before[3][piece]
                    except KeyError:
                        state = self._follow(before, piece)
                    if state:
                        states.append(state)
                        break
                else:
                    raise ValueError(f"no encoding for {word!r}")
            path, end = [], len(word)
            while end:
                size, code, _, _ = states[end]
                path.append(code)
                end -= size
            path.reverse()
            found[word] = b"".join(path)
            last = word
        return found

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [_WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        used = set().union(*split)
        new = [word for word in used if word not in self.words]
        if len(self.words) + len(new) > REMEMBERED:
            self.words, new = {}, used
        if self.n_pairs > REMEMBERED:
            self._forget_pairs()
        self.words |= self.encode_words(sorted(new))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def hash_of(text: Column) -> Column:
    """A hash of the text; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text_hash, pieces) of every row. Decoding gave the same text back if ``hash_of`` it is ``text_hash``."""
    shared = documents.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in chunks(batches, chars=ENCODED_CHARS):
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "pieces": shared.value.encode(batch["text"].tolist())})

    return documents.select(solid_id(), hash_of(F.col("text")).alias("text_hash"), "text").mapInPandas(
        encode, "doc_id long, text_hash long, pieces array<int>").withColumn("doc_id", true_id())


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded``, rows with ``pieces``, with the ``text`` that the pieces stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(Pieces(model_file))

    @F.pandas_udf("string")
    def decode(pieces: pd.Series) -> pd.Series:
        return pieces.map(shared.value.decode)

    return encoded.withColumn("text", decode("pieces"))
