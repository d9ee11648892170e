"""Per-document token counts, for token budgets, data mixtures and length limits."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tradewatch.llm.tasks import Columns, with_text_metrics, broadcast_per_worker
from tradewatch.llm.vocabularies import CHUNK_CHARS, load_encoder, read_tokenizer


def count_tokens(
    docs_df: DataFrame,
    tokenizer_file: str,
    limit: int = 4096,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) for each `text`.

    Counts match the tokenizer's library (`tokenizers` or SentencePiece) on the whole text, without
    added special tokens, truncation or padding. A single Arrow UDF encodes batches of similar byte
    size and returns only lengths; no shuffle is required. Texts longer than `chunk_chars`
    characters are encoded in chunks, split at boundaries that no token can span.

    Null and empty texts have zero bytes and zero tokens. Duplicate rows are each counted. Other
    columns pass through unchanged, including nulls, unless an output column replaces them.
    """
    get_encoder = broadcast_per_worker(
        docs_df.sparkSession, load_encoder, read_tokenizer(tokenizer_file)
    )

    def compute_counts(texts: pa.Array) -> Columns:
        byte_counts = pc.binary_length(texts)
        token_counts = get_encoder().count(texts.to_pylist(), chunk_chars)
        return {
            "n_bytes": byte_counts,
            "n_tokens": token_counts,
            "over_limit": token_counts > limit,
        }

    return with_text_metrics(
        docs_df, compute_counts, "n_bytes long, n_tokens long, over_limit boolean"
    )
