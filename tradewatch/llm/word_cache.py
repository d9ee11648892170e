"""Worker-local cache of per-word results, since most words in a corpus are repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradewatch.llm.arrays import numbers

CACHE_BYTES = 64 * 1024 * 1024


class WordCache:
    """Memoises `compute` per word. When full, evicts all words outside the current batch."""

    def __init__(
        self, compute: Callable[[pa.Array], dict], capacity: int = CACHE_BYTES
    ):
        self.compute, self.capacity = compute, capacity
        self.known = self._computed(pa.array([], pa.string()))

    def _computed(self, words: pa.Array) -> pa.Table:
        return pa.table({"word": words} | self.compute(words))

    def results(self, words: pa.Array) -> pa.Table:
        """Return one result row per input word, computing only the cache misses."""
        encoded = words.cast(pa.string()).dictionary_encode()
        distinct_words = encoded.dictionary
        positions = pc.index_in(self.known["word"], distinct_words)
        hit_indices = numbers(positions.drop_null())
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_rows = self._computed(distinct_words.take(miss_indices))
        rows = pa.concat_tables(
            (self.known.filter(positions.is_valid()), new_rows)
        ).combine_chunks()
        has_capacity = self.known.nbytes + new_rows.nbytes <= self.capacity
        self.known = pa.concat_tables((self.known, new_rows)) if has_capacity else rows
        row_indices = np.empty(len(distinct_words), np.int32)
        row_indices[np.concatenate((hit_indices, miss_indices))] = np.arange(
            len(distinct_words)
        )
        return rows.drop_columns("word").take(row_indices[numbers(encoded.indices)])
