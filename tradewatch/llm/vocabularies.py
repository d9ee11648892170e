"""Load pretrained tokenizers from files and encode texts of any length."""

import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import sentencepiece
import tokenizers

from tradewatch.llm.arrays import balanced_slices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 1024 * 1024
WORD_BOUNDARY_MARKER = "▁"

# The tokenizer libraries use about 100 bytes of memory per input byte in a single call.
CHUNK_CHARS = 4096
BYTES_PER_CALL = 256 * 1024


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file after checking that it is small enough to broadcast."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES:,} bytes.")
    return Path(path).read_bytes()


class Encoder:
    """Chunked encoder that matches the underlying tokenizer exactly and adds no special tokens.

    Long texts are split only where no token can span the boundary. Each chunk after the first
    overlaps the previous one by one character, whose tokens are dropped. This also discards any
    prefix that the tokenizer inserts at the start of its input.
    """

    def encode_whole(self, texts: list[str]) -> list[Sequence[int]]:
        """Return each text's token ids from a single tokenizer call, without chunking."""
        raise NotImplementedError

    def next_cut(self, text: str, position: int) -> int | None:
        """Return the first safe split point at or after `position`, or None."""
        raise NotImplementedError

    def _chunks(self, text: str, chunk_chars: int) -> Iterator[tuple[str, str]]:
        start = 0
        while start < len(text):
            needs_split = len(text) - start > chunk_chars
            stop = needs_split and self.next_cut(text, start + chunk_chars) or len(text)
            overlap = text[max(start - 1, 0) : start]
            yield overlap, overlap + text[start:stop]
            start = stop

    def _encoded_chunks(
        self, texts: list[str], chunk_chars: int
    ) -> Iterator[tuple[int, Sequence]]:
        chunks = [
            (row, overlap, chunk)
            for row, text in enumerate(texts)
            for overlap, chunk in self._chunks(text, chunk_chars)
        ]
        overlaps = list({overlap for _, overlap, _ in chunks})
        overlap_token_counts = dict(
            zip(overlaps, map(len, self.encode_whole(overlaps)))
        )
        for batch in balanced_slices(
            [len(chunk.encode()) for _, _, chunk in chunks], BYTES_PER_CALL
        ):
            encoded = self.encode_whole([chunk for _, _, chunk in chunks[batch]])
            for (row, overlap, _), ids in zip(chunks[batch], encoded):
                yield row, ids[overlap_token_counts[overlap] :]

    def count(self, texts: list[str], chunk_chars: int = CHUNK_CHARS) -> np.ndarray:
        """Count the tokens in each text, discarding the token ids after each batch."""
        counts = np.zeros(len(texts), np.int64)
        for row, ids in self._encoded_chunks(texts, chunk_chars):
            counts[row] += len(ids)
        return counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        parts, counts = [], np.zeros(len(texts), np.int64)
        for row, ids in self._encoded_chunks(texts, CHUNK_CHARS):
            parts.append(np.array(ids, np.int32))
            counts[row] += len(ids)
        return np.concatenate(parts or [np.empty(0, np.int32)]), counts


class SentencePieceEncoder(Encoder):
    """SentencePiece encoder. Splits only between characters that are not adjacent in any piece."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode_whole(self, texts: list[str]) -> list[Sequence[int]]:
        return self.model.encode(texts, num_threads=1) if texts else []

    @cached_property
    def _fragments(self) -> set[str]:
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        bigrams = (piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1))
        return {*bigrams, *(piece for piece in pieces if len(piece) == 1)}

    def next_cut(self, text: str, position: int) -> int | None:
        for boundary in range(max(position, 2), len(text) - 1):
            context = text[boundary - 2 : boundary + 2]
            escaped = context.replace(" ", WORD_BOUNDARY_MARKER)
            # Consecutive unknown characters are merged, and normalisation can merge any characters.
            if (
                escaped[1:3] not in self._fragments
                and escaped[1] in self._fragments
                and escaped[1] != WORD_BOUNDARY_MARKER
                and self.model.normalize(context).endswith(escaped)
            ):
                return boundary
        return None


class JsonEncoder(Encoder):
    """`tokenizers` JSON encoder. Splits before a single space, if the pre-tokenizer does too."""

    _LONE_SPACE = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")

    def __init__(self, content: bytes):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = tokenizers.Tokenizer.from_buffer(content)
        self.model.no_truncation()
        self.model.no_padding()

    def encode_whole(self, texts: list[str]) -> list[Sequence[int]]:
        return [
            enc.ids
            for enc in self.model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    @cached_property
    def _splits_at_spaces(self) -> bool:
        normalizer = self.model.normalizer
        pre_tokenizer = self.model.pre_tokenizer
        added_tokens = self.model.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            " " in token.content.strip() for token in added_tokens
        ):
            return False
        probe = "a b" if normalizer is None else normalizer.normalize_str("a b")
        return len(pre_tokenizer.pre_tokenize_str(probe)) > 1

    def next_cut(self, text: str, position: int) -> int | None:
        match = self._splits_at_spaces and self._LONE_SPACE.search(text, position)
        return match.start() if match else None


def load_encoder(content: bytes) -> Encoder:
    """Create an encoder from the contents of a `.json` or `.model` file."""
    return (
        JsonEncoder(content)
        if content.startswith(b"{")
        else SentencePieceEncoder(content)
    )


def ignores_whitespace(encoder: Encoder) -> bool:
    """Check whether encoding a text equals encoding its words separately, for any whitespace."""
    probe = " One  two,\tthree's\n\n4.5\r\n(é)\x0b́x\x0c?! "
    text_ids, *ids_per_word = encoder.encode_whole([probe, *probe.split()])
    return list(text_ids) == list(chain.from_iterable(ids_per_word))
