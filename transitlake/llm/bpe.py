"""Byte-level byte-pair encoding of whole texts into token ids, and back.

A text is cut into pieces by ``SPLIT_PATTERN``; each piece is encoded on its
own. Pieces not seen before by a Python worker are encoded together: pieces of
similar length form one padded matrix of token ids, in which every row merges
its leftmost pair of minimal rank per pass, with hashed lookups of the pairs,
until no row has a pair of the vocabulary left. Encoded pieces are remembered
up to a bounded number.

The ids of a text are kept as one binary value, little-endian unsigned 32-bit
integers, the form in which training shards store them
(``numpy.frombuffer(ids, "<u4")`` reads it).
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.store import in_short_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

NO_RANK = np.int32(2**31 - 1)
BLOCK_CHARS = 1 << 19
REMEMBERED_PIECES = 200_000
LONG_PIECE = 256
MATRIX_CELLS = 1 << 18


class PairTable:
    """Ranks of token pairs in a hash table that numpy arrays can be looked up in."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full((1 << self.bits) + 64, -1, np.int64)
        self.ranks = np.full(len(self.keys), NO_RANK, np.int32)
        self.probes = 1
        if not pairs:
            return
        wanted = np.fromiter(pairs, np.int64, len(pairs))
        for key, slot in zip(wanted.tolist(), self._slots(wanted).tolist()):
            step = slot
            while self.keys[step] != -1:
                step += 1
            self.keys[step], self.ranks[step] = key, pairs[key]
            self.probes = max(self.probes, step - slot + 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NO_RANK`` where the pair merges to no token or an id is negative (padding)."""
        keys = (left.astype(np.int64) << 32) | right
        keys[(left < 0) | (right < 0)] = -2
        flat = keys.ravel()
        slots = self._slots(flat)
        found = np.where(self.keys[slots] == flat, self.ranks[slots], NO_RANK)
        open_ = np.flatnonzero((self.keys[slots] != flat) & (self.keys[slots] != -1))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slots[open_] += 1
            here = self.keys[slots[open_]]
            hit = here == flat[open_]
            found[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (here != -1)]
        return found.reshape(keys.shape)


class BytePairCoder:
    """Encodes and decodes texts by the ranks of a vocabulary file."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pairs = PairTable(self.ranks)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text; null is empty."""
        out, begin, chars = [], 0, 0
        for end, text in enumerate(texts, 1):
            chars += len(text or "")
            if chars >= BLOCK_CHARS or end == len(texts):
                out += self._encode_block(texts[begin:end])
                begin, chars = end, 0
        return out

    def _encode_block(self, texts: list[str | None]) -> list[bytes]:
        pieces = [self.split.findall(text or "") for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        new = set()
        for own in pieces:
            new.update(set(own).difference(self.known))
        new = list(new)
        self.known.update(zip(new, self.merge([piece.encode() for piece in new])))
        get = self.known.__getitem__
        out = [b"".join(map(get, own)) for own in pieces]
        for piece in new:
            if len(piece) > LONG_PIECE:
                del self.known[piece]
        return out

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of every piece. Pieces go into matrices by the power of two above their length."""
        out: list[bytes] = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (whole := self.ranks.get(piece)) is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                out[i] = self._merge_long(self.single[np.frombuffer(piece, np.uint8)]).astype("<u4").tobytes()
            else:
                buckets.setdefault(len(piece).bit_length(), []).append(i)
        for bits, members in buckets.items():
            for at in range(0, len(members), MATRIX_CELLS >> bits):
                own = members[at : at + (MATRIX_CELLS >> bits)]
                for i, ids in zip(own, self._merge_matrix([pieces[i] for i in own])):
                    out[i] = ids
        return out

    def _merge_matrix(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.array([len(piece) for piece in pieces])
        width = int(lengths.max())
        filled = np.arange(width) < lengths[:, None]
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[filled] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        rows, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(rows):
            ranks = self.pairs.lookup(ids[:, :-1], ids[:, 1:]) if ids.shape[1] > 1 else np.full((len(ids), 1), NO_RANK)
            best = ranks.argmin(axis=1)
            least = ranks[np.arange(len(ids)), best]
            done = least == NO_RANK
            if done.any():
                counts = (ids[done] >= 0).sum(axis=1)
                for row, own, n in zip(rows[done].tolist(), ids[done].astype("<u4"), counts.tolist()):
                    out[row] = own[:n].tobytes()
                ids, rows, best, least = ids[~done], rows[~done], best[~done], least[~done]
                if not len(rows):
                    break
            ids[np.arange(len(ids)), best] = least
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > best[:, None]), axis=1)
        return out

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One long piece. All places of the minimal pair merge in one pass where merging one by one gives the same."""
        while len(ids) > 1:
            ranks = self.pairs.lookup(ids[:-1], ids[1:])
            least = ranks.min()
            if least == NO_RANK:
                break
            at = np.flatnonzero(ranks == least)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-9) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            if len(at) > 1:
                merged = self._merged(ids, at, least)
                touching = at[:-1][np.diff(at) == 2]
                between = self.pairs.lookup(np.full(len(touching), least), ids[touching + 2])
                if self.pairs.lookup(merged[:-1], merged[1:]).min(initial=NO_RANK) > least and between.min(initial=NO_RANK) > least:
                    ids = merged
                    continue
            ids = self._merged(ids, at[:1], least)
        return ids

    @staticmethod
    def _merged(ids: np.ndarray, at: np.ndarray, token: np.int32) -> np.ndarray:
        ids = ids.copy()
        ids[at] = token
        return np.delete(ids, at + 1)

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def coder(rank_file: bytes) -> BytePairCoder:
    """The coder of a vocabulary, built once per Python worker."""
    return BytePairCoder(rank_file)


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The vocabulary file as bytes (under 1 MB); ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_ids(text: Column | str, rank_file: bytes) -> Column:
    """The token ids of a text column as binary; a null text has no ids (an empty value, not null)."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(coder(rank_file).encode(texts.to_pylist()), pa.binary())

    return encode(text)


def decoded_text(ids: Column | str, rank_file: bytes) -> Column:
    """The bytes that a column of token ids stands for (UTF-8, if the ids come from whole texts)."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        table = coder(rank_file)
        return pa.array([table.decode(ids) for ids in column.to_pylist()], pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, rank_file: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text and their number (``<into>``, ``n_tokens``).

    Null and empty texts have no tokens. Columns of the same names are replaced.
    """
    return docs.withColumn(into, token_ids(text, rank_file)).withColumn(
        "n_tokens", F.expr(f"octet_length(`{into}`) div 4").cast("long")
    )


def token_round_trip_job(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both per document.

    Equal digests of the text and of the decoded bytes show that no text is damaged.
    """
    in_short_batches(spark)
    ranks = read_ranks(tokenizer_dir)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(docs, ranks).select("doc_id", "n_tokens", "token_ids")
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decoded_text("token_ids", ranks), 256).alias("decoded_sha256"),
    )
