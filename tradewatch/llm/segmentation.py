"""N-best SentencePiece encoding of whole documents, and decoding back to text.

Training on several encodings of a text makes a model robust to how words are split (Kudo, "Subword
Regularization", 2018). An encoding's score is the sum of its pieces' scores. For a unigram model
the best encoding matches SentencePiece's own output. A BPE model's scores are merge ranks, so its
encodings are valid and decode to the same text, but may differ from the standard BPE encoding.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.arrays import (
    balanced_slices,
    nest,
    numbers,
    lengths_to_offsets,
    run_indices,
    unnest,
)
from tradewatch.llm.lattice import Lattice, PieceModel
from tradewatch.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    map_batches,
    broadcast_per_worker,
    split_text_batches,
    sanitize_text,
)
from tradewatch.llm.vocabularies import read_tokenizer
from tradewatch.llm.word_cache import WordCache

LATTICE_BYTES = 128 * 1024
IDS_PER_BATCH = BATCH_BYTES // 4


class Segmenter:
    """Finds the N best encodings of texts.

    No piece spans two words, so a text's best path is the concatenation of its words' best paths,
    which are cached. The next N - 1 paths can differ from it only in the N - 1 words with the
    smallest score margin over their second-best path. The backward search covers only those words.
    """

    def __init__(self, model_bytes: bytes):
        self.model = PieceModel(model_bytes)
        self.cache = WordCache(self._best_of_words)

    def _best_of_words(self, words: pa.Array) -> Columns:
        ids, scores, margins = [], [], []
        for word_slice in balanced_slices(
            numbers(pc.binary_length(words)), LATTICE_BYTES
        ):
            lattice = Lattice(self.model, words[word_slice])
            edges, edge_offsets, slice_margins = lattice.best_paths()
            token_ids, id_offsets = lattice.ids(edges)
            ids.append(nest(token_ids, id_offsets[edge_offsets]))
            edge_scores = self.model.scores[lattice.pieces[edges]]
            scores.append(np.add.reduceat(edge_scores, edge_offsets[:-1]))
            margins.append(slice_margins)
        return {
            "ids": pa.chunked_array(ids, pa.list_(pa.int32())),
            "score": pa.chunked_array(scores, pa.float64()),
            "regret": pa.chunked_array(margins, pa.float64()),
        }

    def encodings(
        self, texts: pa.Array, n_best: int
    ) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Yield (row index, rank, score, token ids) for the top `n_best` encodings of each text."""
        words, text_offsets = self.model.words(texts)
        best_paths = self.cache.results(words)
        best_ids, id_offsets = unnest(best_paths["ids"])
        scores = np.bincount(
            run_indices(text_offsets), numbers(best_paths["score"]), len(texts)
        )
        margins = numbers(best_paths["regret"])
        candidates = [
            start + _k_smallest_indices(margins[start:stop], n_best - 1)
            for start, stop in pairwise(text_offsets)
        ]
        lattice = Lattice(self.model, words.take(np.concatenate(candidates)))
        edge_ids, edge_offsets = lattice.ids(np.arange(len(lattice.pieces)))
        for row, (word_indices, offset) in enumerate(
            zip(candidates, lengths_to_offsets(list(map(len, candidates))))
        ):
            nodes = lattice.word_nodes[offset : offset + len(word_indices) + 1].tolist()
            span_starts = id_offsets[[text_offsets[row], *(word_indices + 1)]]
            span_stops = id_offsets[[*word_indices, text_offsets[row + 1]]]
            # Token spans outside the candidate words, keyed by the node where each is reinserted.
            fixed_spans = {
                node: best_ids[a:b]
                for node, a, b in zip(nodes, span_starts, span_stops)
            }
            for rank, (loss, edges) in enumerate(
                lattice.search(nodes[0], nodes[-1], n_best), 1
            ):
                parts = [fixed_spans[nodes[0]]]
                for edge, node in zip(edges, lattice.ends[edges].tolist()):
                    parts.append(edge_ids[edge_offsets[edge] : edge_offsets[edge + 1]])
                    if node in fixed_spans:
                        parts.append(fixed_spans[node])
                yield row, rank, scores[row] - loss, np.concatenate(parts)


def _k_smallest_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the `count` smallest values, breaking ties by lowest index."""
    if len(values) <= count:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, count)[count])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:count]])


def _batch_encodings(encodings: Iterator[tuple]) -> Iterator[list[tuple]]:
    buffer, num_ids = [], 0
    for encoding in encodings:
        buffer.append(encoding)
        num_ids += len(encoding[-1])
        if num_ids >= IDS_PER_BATCH:
            yield buffer
            buffer, num_ids = [], 0
    if buffer:
        yield buffer


def encode_n_best(docs_df: DataFrame, model_file: str, n_best: int = 3) -> DataFrame:
    """Compute up to `n_best` top-scoring encodings of each whole document (`doc_id`, `text`).

    Returns one row per encoding: `doc_id`, 1-based `rank`, `score`, `ids`, and `round_trip`, which
    is true if decoding the ids reproduces the text. That holds unless the model normalises the
    text, a character is out of vocabulary with no byte fallback, or the text contains U+2581.

    A null or empty text has one encoding, with no ids and score 0. Ties are broken in an order
    that depends only on the text. Duplicate rows are each encoded, null ids stay null, and other
    columns are ignored. No shuffle is required.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")
    get_segmenter = broadcast_per_worker(
        docs_df.sparkSession, Segmenter, read_tokenizer(model_file)
    )

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            for encodings in _batch_encodings(
                get_segmenter().encodings(batch["text"], n_best)
            ):
                row_indices, ranks, scores, id_lists = zip(*encodings)
                ids = np.concatenate(id_lists)
                offsets = lengths_to_offsets(list(map(len, id_lists)))
                source_rows = batch.take(list(row_indices))
                decoded_bytes = get_segmenter().model.spell(ids, offsets)
                yield {
                    "doc_id": source_rows["doc_id"],
                    "rank": ranks,
                    "score": scores,
                    "ids": nest(ids, offsets),
                    "round_trip": pc.equal(
                        decoded_bytes, source_rows["text"].cast(pa.binary())
                    ),
                }

    texts_df = docs_df.select(F.col("doc_id").cast("long"), sanitize_text())
    schema = "doc_id long, rank int, score double, ids array<int>, round_trip boolean"
    return map_batches(texts_df, encode_batches, schema)


def decode(encodings_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` into a `text` column, replacing any existing column of that name.

    Null lists decode to null, and control pieces produce no text. Null or out-of-vocabulary ids
    are treated as the unknown piece, and byte pieces that are not valid UTF-8 become U+FFFD.
    """
    get_model = broadcast_per_worker(
        encodings_df.sparkSession, PieceModel, read_tokenizer(model_file)
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            lengths = numbers(id_lists.value_lengths().fill_null(0))
            for row_slice in balanced_slices(lengths, IDS_PER_BATCH):
                ids = numbers(id_lists[row_slice].flatten().fill_null(-1))
                ids = np.where(
                    (ids >= 0) & (ids < len(get_model().scores)),
                    ids,
                    get_model().unknown,
                )
                decoded_bytes = (
                    get_model()
                    .spell(ids, lengths_to_offsets(lengths[row_slice]))
                    .to_pylist()
                )
                texts = [
                    raw_text.decode(errors="replace") for raw_text in decoded_bytes
                ]
                yield pa.array(
                    texts, pa.string(), mask=numbers(id_lists[row_slice].is_null())
                )

    return encodings_df.withColumn("text", F.arrow_udf(decode_batches, "string")("ids"))
