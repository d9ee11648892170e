import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tradewatch.llm import queries
from tradewatch.llm.token_counts import count_tokens
from tradewatch.llm.vocabularies import load_encoder, read_tokenizer, tokenizer_path

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]


def reference_token_ids(tokenizer_name, texts):
    texts = [text or "" for text in texts]
    if tokenizer_name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(tokenizer_name)).encode(
            texts
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunking_at_every_safe_boundary_preserves_counts(name):
    rng = random.Random(0)
    fragments = [
        *filter(None, EDGE_CASE_TEXTS),
        *" \n\r;'é▁",
        "the",
        "ing",
        "it's",
        "    ",
        "word word",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    counts = load_encoder(read_tokenizer(tokenizer_path(name))).count(
        texts, chunk_chars=1
    )
    assert counts.tolist() == list(map(len, reference_token_ids(name, texts)))


def test_finds_chunk_boundary_in_text_without_spaces():
    encoder = load_encoder(read_tokenizer(tokenizer_path(TOKENIZER_FILES[0])))
    assert 100 <= encoder.next_cut("日本語の文章。" * 100, 100) < 110


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_and_long_text_counts_match_reference_tokenizer(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        "x" * 20_000,
        generate_text(2, 30),
        generate_text(2, 30),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "n_tokens", "N_BYTES", "a.b"
    )
    result = count_tokens(docs, tokenizer_path(name), limit=10)
    assert result.columns == [
        "doc_id",
        "text",
        "a.b",
        "n_bytes",
        "n_tokens",
        "over_limit",
    ]
    actual = collect_by_key(result, "doc_id")
    for n, (text, ids) in enumerate(zip(texts, reference_token_ids(name, texts))):
        assert actual[n][-3:] == (len((text or "").encode()), len(ids), len(ids) > 10)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(None, "a"), (1, "a"), (1, "a")], "doc_id long, text string"
    )
    path = tokenizer_path(TOKENIZER_FILES[0])
    assert [row.n_tokens for row in count_tokens(docs, path).collect()] == [1, 1, 1]
    assert count_tokens(docs.limit(0), path).collect() == []


def test_query_matches_reference_tokenizer_on_sample_data(spark, sample_dir):
    docs = queries.read(spark, sample_dir, "documents").collect()
    actual = collect_by_key(queries.document_token_counts(spark, sample_dir), "doc_id")
    expected_ids = reference_token_ids(queries.PIECE_MODEL, [doc.text for doc in docs])
    assert [actual[doc.doc_id].n_tokens for doc in docs] == list(map(len, expected_ids))
