"""Compression-based language identification using one dictionary per language.

A Zstandard raw-content dictionary is plain text that the compressor can back-reference. A
dictionary of a language's frequent words compresses text in that language better than the others.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.bounded import MAX_BROADCAST_BYTES, fetch
from tradewatch.llm.arrays import numbers
from tradewatch.llm.joins import draw, top_n_per_key
from tradewatch.llm.tasks import (
    Columns,
    with_text_metrics,
    broadcast_per_worker,
    sanitize_text,
)

UNDETERMINED = "und"

# Compress in blocks, since a long text would soon match against itself instead of the dictionary.
BLOCK_BYTES = 8192

# Split long runs of letters so that scripts written without spaces can also fill a dictionary.
_WORD_PATTERN = r"[\p{L}\p{M}]{1,24}"
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# Zstandard stores a block raw unless it shrinks. This padding makes even one word compressible.
_END_PADDING = b" " * 32

Dictionaries = dict[str, bytes]


def learn_dictionaries(
    examples: DataFrame, sample_size: int = 1000, dictionary_bytes: int = 64 * 1024
) -> Dictionaries:
    """Build a dictionary per `lang` from `examples` (`text`, `lang`), most common language first.

    Each holds the words with the highest document frequency in a sample of at most `sample_size`
    full texts in that language, selected by a hash of the text. Duplicate texts count once, and
    rows with no language or no letters are ignored.
    """
    examples = examples.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text()
    )
    examples = examples.filter(F.col("text").rlike(r"\p{L}"))
    lang_stats = examples.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts")
    )
    text_counts = fetch(
        lang_stats.orderBy(F.desc("rows"), "lang").select("lang", "texts"),
        "languages",
        MAX_BROADCAST_BYTES // dictionary_bytes,
    )
    if not text_counts:
        return {}
    # Duplicates hash alike, so base the sampling fraction on distinct texts rather than rows.
    oversample_size = 1.5 * sample_size + 32
    fractions = [
        F.lit(value)
        for lang, count in text_counts
        for value in (lang, oversample_size / count)
    ]
    sampled = examples.filter(
        draw("text") < F.create_map(*fractions)[F.col("lang")]
    ).distinct()
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    doc_frequencies = (
        top_n_per_key(sampled, "lang", sample_size, draw("text"))
        .select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .agg(F.struct(F.count("*"), F.xxhash64("word"), "word").alias("entry"))
    )
    # Put frequent words last, where back-references are cheapest to encode.
    contents = (
        top_n_per_key(doc_frequencies, "lang", dictionary_bytes // 4, F.desc("entry"))
        .groupBy("lang")
        .agg(F.array_join(F.sort_array(F.collect_list("entry"))["word"], " "))
    )
    content_by_lang = dict(fetch(contents, "languages", len(text_counts)))
    return {
        lang: f" {content_by_lang[lang]} ".encode().rjust(8)[-dictionary_bytes:]
        for lang, _ in text_counts
        if lang in content_by_lang
    }


def _build_compressors(dictionaries: Sequence[bytes]) -> list[zstandard.ZstdCompressor]:
    # This fast mode leaves literals uncompressed. With entropy coding, a short match could cost
    # more than its literals, and another script's dictionary would win by matching nothing.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=6,
        window_log=20,
        hash_log=17,
        write_content_size=False,
    )
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        )
    return compressors


def _compressed_sizes(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return the compressed byte size of each text's lowercased words (row) per language (column).

    Words are deduplicated per block, since repeats would match the block itself with any dictionary.
    """
    rows, blocks = [], []
    for row, text in enumerate(pc.utf8_lower(texts).cast(pa.binary()).to_pylist()):
        for start in range(0, len(text), BLOCK_BYTES):
            if (
                words := text[start : start + BLOCK_BYTES]
                .translate(_LETTERS_ONLY_TABLE)
                .split()
            ):
                rows.append(row)
                blocks.append(b" ".join((b"", *dict.fromkeys(words), _END_PADDING)))
    sizes = np.zeros((len(texts), len(compressors)))
    for column, compressor in zip(sizes.T, compressors):
        np.add.at(column, rows, [len(compressor.compress(block)) for block in blocks])
    return sizes


def identify_language(
    docs: DataFrame, dictionaries: Dictionaries, min_margin: float = 0.05
) -> DataFrame:
    """Add `lang_pred`, `score` and `accepted` columns, based only on each row's full `text`.

    `lang_pred` is the language with the smallest compressed size; ties go to the first dictionary.
    `score` is the margin: the relative size reduction over the runner-up, from 0 to 1, or 1 if
    there is only one language. A text is `accepted` if its margin is at least `min_margin`. Lower
    margins indicate mixed languages or too few words to classify.

    Null texts and texts without letters are labelled `und` with score 0 and are not accepted. The
    same applies to all texts if `dictionaries` is empty. Duplicate rows are each classified. Other
    columns pass through unless overwritten by one of the new columns.
    """
    labels = np.array([*dictionaries, UNDETERMINED], object)
    get_compressors = broadcast_per_worker(
        docs.sparkSession, _build_compressors, list(dictionaries.values())
    )

    def classify(texts: pa.Array) -> Columns:
        # Pad with two infinite sizes so that a best and a runner-up always exist.
        sizes = _compressed_sizes(texts, get_compressors())
        sizes = np.pad(sizes, ((0, 0), (0, 2)), constant_values=np.inf)
        best, runner_up = np.sort(sizes, axis=1)[:, :2].T
        has_prediction = numbers(pc.match_substring_regex(texts, r"\pL")) & np.isfinite(
            best
        )
        margins = 1 - np.divide(
            best, runner_up, out=np.ones(len(texts)), where=has_prediction
        )
        return {
            "lang_pred": labels[np.where(has_prediction, sizes.argmin(axis=1), -1)],
            "score": margins,
            "accepted": has_prediction & (margins >= min_margin),
        }

    return with_text_metrics(
        docs, classify, "lang_pred string, score double, accepted boolean"
    )
