"""Packs tokenized documents into fixed-length training sequences with little padding.

Uses bounded-space best-fit bin packing (Csirik and Johnson, "Bounded space on-line bin packing:
best is better than first", 2001). Each partition packs its own documents in a streaming pass, so
only the windows still open at the end of the partition are shuffled.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.arrays import nest, numbers, lengths_to_offsets, unnest
from tradewatch.llm.joins import store
from tradewatch.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    broadcast_per_worker,
    small_transfers,
    split_text_batches,
    sanitize_text,
)
from tradewatch.llm.vocabularies import ignores_whitespace, load_encoder, read_tokenizer
from tradewatch.llm.word_cache import WordCache

ID_TYPE = np.dtype("<u4")
WINDOWS_PER_MERGE = 512

_WINDOWS_SCHEMA = """n_tokens long, token_ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""
_WINDOWS_PER_BATCH = 256
_WORDS_PER_TEXT = 256
_SEPARATOR = "\x01"


class DocumentEncoder:
    """Encodes texts to token ids, caching per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_bytes: bytes):
        self.encoder = load_encoder(tokenizer_bytes)
        self.separator = self.encoder.encode_whole([_SEPARATOR])[0]
        self.cache = (
            WordCache(self._encode_words) if ignores_whitespace(self.encoder) else None
        )

    def _encode_words(self, words: pa.Array) -> Columns:
        """Encode words in separator-joined batches, or singly if a word contains the separator."""
        words = words.to_pylist()
        if len(self.separator) == 1:
            texts = [
                f" {_SEPARATOR} ".join((*batch, ""))
                for batch in batched(words, _WORDS_PER_TEXT)
            ]
            ids, _ = self.encoder.encode(texts)
            separator_idx = np.flatnonzero(ids == self.separator[0])
            if len(separator_idx) == len(words):
                counts = np.diff(separator_idx, prepend=-1) - 1
                return {
                    "ids": nest(
                        np.delete(ids, separator_idx), lengths_to_offsets(counts)
                    )
                }
        ids, counts = self.encoder.encode(words)
        return {"ids": nest(ids, lengths_to_offsets(counts))}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets of each text."""
        if self.cache is None:
            ids, counts = self.encoder.encode(texts.to_pylist())
            return ids, lengths_to_offsets(counts)
        words = pc.ascii_split_whitespace(texts)
        ids, word_offsets = unnest(self.cache.results(words.flatten())["ids"])
        return ids, word_offsets[numbers(words.offsets)]


@dataclass
class Piece:
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, count: int) -> "Piece":
        """Remove the first `count` ids from this piece and return them as a new piece."""
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:count].copy())
        self.start, self.ids = self.start + count, self.ids[count:]
        return head


class Packer:
    """Keeps up to `limit` open windows of `length` tokens, sorted by remaining capacity."""

    def __init__(self, length: int, limit: int, max_padding: int):
        self.length = length
        self.limit = limit
        self.max_padding = max_padding
        self.rooms: list[int] = []
        self.windows: list[list[Piece]] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Add each piece to its best-fit window, and yield windows as they close."""
        for piece in pieces:
            while size := len(piece.ids):
                best_fit_idx = bisect_left(self.rooms, size)
                if size >= self.length:
                    yield [piece.cut(self.length)]
                elif best_fit_idx == self.limit:
                    free_space = self.rooms.pop(0)
                    fullest = self.windows.pop(0)
                    yield (
                        [*fullest, piece.cut(free_space)]
                        if free_space > self.max_padding
                        else fullest
                    )
                else:
                    self._add(best_fit_idx, piece.cut(size))
                    if self.rooms[0] == 0:
                        del self.rooms[0]
                        yield self.windows.pop(0)

    def _add(self, index: int, piece: Piece) -> None:
        free_space, window = self.length, []
        if index < len(self.rooms):
            free_space = self.rooms.pop(index)
            window = self.windows.pop(index)
        window.append(piece)
        index = bisect_left(self.rooms, free_space - len(piece.ids))
        self.rooms.insert(index, free_space - len(piece.ids))
        self.windows.insert(index, window)


def _as_columns(windows: Iterable[list[Piece]]) -> Iterator[Columns]:
    for batch in batched(windows, _WINDOWS_PER_BATCH):
        columns = {"n_tokens": [], "token_ids": [], "pieces": []}
        for window in batch:
            offset, pieces = 0, []
            for piece in window:
                pieces.append(
                    (
                        piece.doc_id,
                        piece.start,
                        len(piece.ids),
                        piece.doc_tokens,
                        offset,
                    )
                )
                offset += len(piece.ids)
            columns["n_tokens"].append(offset)
            columns["token_ids"].append(b"".join(piece.ids for piece in window))
            columns["pieces"].append(pieces)
        yield columns


def _repack_leftovers(
    leftovers: pa.RecordBatch, length: int, max_padding: int
) -> Iterator[list[Piece]]:
    """Repack with best-fit decreasing, then pack any still underfilled windows sequentially."""
    pieces = []
    for window in leftovers.sort_by("sequence_id").to_pylist():
        ids = np.frombuffer(window["token_ids"], ID_TYPE)
        for meta in window["pieces"]:
            piece_ids = ids[meta["offset"] : meta["offset"] + meta["length"]]
            pieces.append(
                Piece(meta["doc_id"], meta["doc_tokens"], meta["start"], piece_ids)
            )
    best_fit = Packer(length, len(pieces), max_padding)
    next_fit = Packer(length, 1, max_padding)
    yield from best_fit.pack(sorted(pieces, key=lambda piece: -len(piece.ids)))
    for free_space, window in zip(best_fit.rooms, best_fit.windows):
        yield from [window] if free_space <= max_padding else next_fit.pack(window)
    yield from next_fit.windows


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    length: int = 2048,
    open_windows: int = 128,
    max_padding: int = 32,
) -> DataFrame:
    """Pack documents (`doc_id`, `text`) into sequences of at most `length` tokens.

    Each document is tokenized and terminated with `eos_id`. One longer than `length` is first
    split into full sequences. Each partition keeps up to `open_windows` windows, adds the rest of
    a document to the best-fit window, and flushes the fullest window when none fits. The document
    is split to fill that window only if it would otherwise need more than `max_padding` pad
    tokens. The windows left open are then merged, about `WINDOWS_PER_MERGE` at a time; each merge
    leaves at most one underfilled sequence.

    Returns a row per sequence: a unique `sequence_id`, `n_tokens`, `token_ids` (little-endian
    unsigned 32-bit, unpadded) and its `pieces`. The windows are written to the shared directory,
    so they stay the same when an executor is lost.

    A null or empty text encodes to just `eos_id`. Every row is packed, including duplicates, and
    null ids are preserved. Other columns are ignored. Empty input produces no sequences.
    """
    if min(length, open_windows) < 1:
        raise ValueError("length and open_windows must be at least 1.")
    get_encoder = broadcast_per_worker(
        docs.sparkSession, DocumentEncoder, read_tokenizer(tokenizer_file)
    )

    def tokenize_documents(batches: Batches) -> Iterator[Piece]:
        for batch in split_text_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids.astype(ID_TYPE), offsets[1:], eos_id)
            bounds = (offsets + np.arange(len(offsets))).tolist()
            for doc_id, start, stop in zip(
                batch["doc_id"].to_pylist(), bounds, bounds[1:]
            ):
                yield Piece(doc_id, stop - start, 0, ids[start:stop])

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        packer = Packer(length, open_windows, max_padding)
        for is_leftover, windows in (
            (False, packer.pack(tokenize_documents(batches))),
            (True, packer.windows),
        ):
            for columns in _as_columns(windows):
                yield columns | {"is_left": [is_leftover] * len(columns["pieces"])}

    def merge_leftovers(leftovers: pa.RecordBatch) -> Iterator[Columns]:
        # The first pass uses even sequence ids; each merge group gets its own range of odd ids.
        next_id = (leftovers["merge"][0].as_py() << 32) + 1
        for columns in _as_columns(_repack_leftovers(leftovers, length, max_padding)):
            sequence_ids = next_id + 2 * np.arange(len(columns["pieces"]))
            next_id = sequence_ids[-1] + 2
            yield columns | {"sequence_id": sequence_ids}

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    windows = map_batches(
        texts, pack_partition, f"{_WINDOWS_SCHEMA}, is_left boolean"
    ).select((2 * F.monotonically_increasing_id()).alias("sequence_id"), "*")
    with small_transfers(docs.sparkSession):
        windows, totals = store(windows, left="count_if(is_left)")
    merge_key = F.pmod(
        F.xxhash64("sequence_id"), math.ceil(totals["left"] / WINDOWS_PER_MERGE) or 1
    )
    leftovers = windows.filter("is_left").withColumn("merge", merge_key)
    schema = f"sequence_id long, {_WINDOWS_SCHEMA}"
    merged = map_groups(leftovers, ["merge"], merge_leftovers, schema)
    return windows.filter("NOT is_left").select(merged.columns).unionByName(merged)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `sequences` to one row per piece, with its source span, position and token ids."""
    bytes_per_id = ID_TYPE.itemsize
    piece_ids_expr = f"substring(token_ids, int({bytes_per_id} * `offset` + 1), int({bytes_per_id} * length))"
    return (
        sequences.select("sequence_id", "token_ids", F.inline("pieces"))
        .withColumn("token_ids", F.expr(piece_ids_expr))
        .select(
            *("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32")),
            *("doc_tokens", "sequence_id", "offset", "token_ids"),
        )
    )
