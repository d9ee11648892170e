import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tradewatch.llm import queries
from tradewatch.llm.segmentation import Segmenter, decode, encode_n_best
from tradewatch.llm.vocabularies import read_tokenizer, tokenizer_path


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(queries.PIECE_MODEL)


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram model in SentencePiece's protobuf format."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = b"".join(encode_piece(text, score) for text, score in scores.items())
    return (
        encode_piece("<unk>", 0, piece_type=2)
        + pieces
        + encode_field(3, encode_field(1, b"identity"))
    )


def brute_force_scores(text: str, scores: dict[str, float]) -> list[float]:
    if not text:
        return [0.0]
    prefixes = [text[:end] for end in range(1, len(text) + 1) if text[:end] in scores]
    return [
        scores[prefix] + rest
        for prefix in prefixes
        for rest in brute_force_scores(text[len(prefix) :], scores)
    ]


@pytest.mark.parametrize("extra", [[], ["b▁a"]])
def test_unigram_n_best_matches_sentencepiece(extra):
    rng = random.Random(3)
    pieces = [*"▁abc", *"▁a ▁b ab ba bc ca aa abc ▁ab cab aaa ▁cab".split(), *extra]
    model_proto = build_unigram_model(
        {piece: -rng.randint(64, 640) / 64 for piece in pieces}
    )
    processor = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        "".join(rng.choices("aabc ", k=rng.randint(1, 40))) + "c" for _ in range(150)
    ]
    texts.append("".join(rng.choices("aabc", k=600)))
    actual = [[] for _ in texts]
    for text_idx, rank, score, ids in Segmenter(model_proto).encodings(
        pa.array(texts), 6
    ):
        assert rank == len(actual[text_idx]) + 1 and score == sum(
            map(processor.get_score, ids.tolist())
        )
        assert processor.decode(ids.tolist()) == " ".join(texts[text_idx].split())
        actual[text_idx].append((score, tuple(ids)))
    for text, encodings in zip(texts, actual):
        expected = [
            sum(map(processor.get_score, ids))
            for ids in processor.nbest_encode_as_ids(text, 6)
        ]
        assert [score for score, _ in encodings] == expected and len(
            set(encodings)
        ) == len(expected)


@pytest.mark.parametrize("wanted", [1, 10, 5000])
def test_pretrained_model_n_best_matches_brute_force(model_file, wanted):
    processor = SentencePieceProcessor(model_file=model_file)
    scores = {
        processor.id_to_piece(n): processor.get_score(n) for n in range(259, 32_000)
    }
    texts = ["the station", "aaaaaaa", "a  b c", "größer", "x"]
    actual = list(
        Segmenter(read_tokenizer(model_file)).encodings(pa.array(texts), wanted)
    )
    for n, text in enumerate(texts):
        expected = sorted(
            brute_force_scores(processor.normalize(text), scores), reverse=True
        )[:wanted]
        assert [score for text_idx, _, score, _ in actual if text_idx == n] == expected


def test_edge_case_and_long_texts_round_trip_in_every_encoding(spark, model_file):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        "=" * 5000,
        "same text",
        "same text",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "ids", "rank", "score"
    )
    rows = decode(
        with_conflicting_columns(encode_n_best(docs, model_file), "text"), model_file
    ).collect()
    processor = SentencePieceProcessor(model_file=model_file)
    encodings = [
        [tuple(row.ids) for row in rows if row.doc_id == n] for n in range(len(texts))
    ]
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.text == processor.decode(row.ids) == text.replace("▁", " ")
        assert row.round_trip == ("▁" not in text)
    assert encodings[0] == encodings[1] == [()] and encodings[-1] == encodings[-2]
    assert all(
        len(set(doc_encodings)) == len(doc_encodings) >= 1
        for doc_encodings in encodings
    )
    assert [len(doc_encodings) for doc_encodings in encodings[-6:]] == [
        1,
        3,
        3,
        3,
        3,
        3,
    ]


def test_decode_handles_null_and_invalid_token_ids(spark, model_file):
    id_lists = [None, [1, 2], [None, 99_999], [258]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    assert [row.text for row in decode(ids_df, model_file).collect()] == [
        None,
        "",
        "⁇  ⁇ ",
        "\ufffd",
    ]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, model_file):
    docs = spark.createDataFrame(
        [(None, "a"), (1, None), (1, None)], "doc_id long, text string"
    )
    assert [row.doc_id for row in encode_n_best(docs, model_file, 1).collect()] == [
        None,
        1,
        1,
    ]
    assert encode_n_best(docs.limit(0), model_file).collect() == []


def test_query_round_trips_sample_data(spark, sample_dir):
    result = queries.document_segmentations(spark, sample_dir)
    doc_count = queries.read(spark, sample_dir, "documents").count()
    assert result.selectExpr("count_if(rank = 1)", "every(round_trip)").first() == (
        doc_count,
        True,
    )
