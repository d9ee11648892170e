import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tradewatch.llm import packing, queries
from tradewatch.llm.vocabularies import tokenizer_path

WORD_BPE = "word_bpe_49k.json"


def validate_and_get_lengths(pieces, texts, tokenizer_name, max_length):
    """Assert that pieces cover documents and sequences without gaps or overlaps; return sequence lengths."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(texts, encodings)
    }
    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        piece_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert (
            piece.start == doc_offsets[piece.doc_id]
            and piece.length == len(piece_ids) > 0
        )
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_ids, "<u4").tobytes())
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert (
        doc_offsets == {n: len(ids) for n, ids in ids_by_doc.items()}
        and max(seq_lengths.values()) <= max_length
    )
    return list(seq_lengths.values())


def test_packer_uses_best_fit_and_emits_fullest_window():
    packer = packing.Packer(length=10, limit=2, max_padding=10)
    pieces = [
        packing.Piece(n, size, 0, np.zeros(size))
        for n, size in enumerate((5, 7, 2, 6, 5))
    ]
    emitted = [[piece.doc_id for piece in window] for window in packer.pack(pieces)]
    assert emitted == [[1, 2], [0, 4]] and packer.rooms == [4]


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_packs_edge_case_and_long_texts_without_token_loss(spark, monkeypatch, name):
    monkeypatch.setattr(packing, "WINDOWS_PER_MERGE", 8)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(n % 90, rng.randint(1, 60)) for n in range(300)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, 4), "sequence_id", "offset", "pieces"
    )
    sequences = packing.pack(
        docs, tokenizer_path(name), 1, 128, open_windows=4, max_padding=3
    )
    pieces = packing.explode_pieces(sequences).collect()
    lengths = validate_and_get_lengths(pieces, dict(enumerate(texts)), name, 128)
    assert sum(length < 125 for length in lengths) <= 2


def test_documents_just_over_half_sequence_length_need_little_padding(spark):
    texts = ["a " * 69] * 100
    sequences = packing.pack(
        make_documents_df(spark, texts), tokenizer_path(WORD_BPE), 1, 128, 8, 2
    )
    pieces = packing.explode_pieces(sequences).collect()
    assert (
        len(validate_and_get_lengths(pieces, dict(enumerate(texts)), WORD_BPE, 128))
        <= 56
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(None, "a"), (1, "a b"), (1, "a b")], "doc_id long, text string"
    )
    (sequence,) = packing.pack(docs, tokenizer_path(WORD_BPE), 1).collect()
    assert [(p.doc_id, p.length) for p in sequence.pieces] == [
        (1, 3),
        (1, 3),
        (None, 2),
    ]
    assert packing.pack(docs.limit(0), tokenizer_path(WORD_BPE), 1).collect() == []


def test_query_packs_sample_data_with_under_one_percent_padding(spark, sample_dir):
    texts = dict(
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    lengths = validate_and_get_lengths(pieces, texts, WORD_BPE, 2048)
    assert sum(lengths) > 0.99 * 2048 * len(lengths)
