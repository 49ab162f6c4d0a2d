"""Bloom filter for dropping rows with unwanted keys at read time, before they are shuffled."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 32 MB, which gives a false positive rate of about 1% for 20 million keys.
_MAX_WORDS = 1 << 22
# Offsets of the three bit indexes within a hash. The hash's lowest bits select the word.
_BIT_FIELDS = (22, 28, 34)


class Sieve:
    """A Bloom filter built from `hashes`, one non-null column of uniform hashes of at least 40 bits.

    There are no false negatives, but a few false positives. The filter size is capped, so more keys
    raise the false positive rate, which costs extra work but must never change a result.
    """

    def __init__(self, hashes: DataFrame):
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int((key >> {shift}) & 63))" for shift in _BIT_FIELDS
        )
        by_word = hashes.toDF("key").groupBy(
            F.expr(f"int(key & {_MAX_WORDS - 1}) AS word")
        )
        word_masks = by_word.agg(F.expr(f"bit_or({bitmask_expr}) AS bits")).toArrow()
        num_words = min(1 << word_masks.num_rows.bit_length(), _MAX_WORDS)
        words = np.zeros(num_words, np.int64)
        np.bitwise_or.at(
            words,
            word_masks["word"].to_numpy() & (num_words - 1),
            word_masks["bits"].to_numpy(),
        )
        self._words = broadcast_words = hashes.sparkSession.sparkContext.broadcast(
            words
        )

        def might_contain(column: pa.Array) -> np.ndarray:
            keys = column.to_numpy()
            word = broadcast_words.value[keys & (num_words - 1)]
            return np.all(
                [word >> (keys >> shift & 63) & 1 for shift in _BIT_FIELDS], axis=0
            )

        self._passing = might_contain

    def __enter__(self) -> "Sieve":
        return self

    def __exit__(self, *_) -> None:
        """Destroy the broadcast variable. Any filtered results must already be materialized."""
        self._words.destroy()

    def passes(self, key: Column | str) -> Column:
        """Return a boolean column that is true if the filter might contain the hash `key`."""
        might_contain = self._passing

        @F.arrow_udf("boolean")
        def might_contain_udf(keys: pa.Array) -> pa.Array:
            return pa.array(might_contain(keys))

        return might_contain_udf(key)

    def places(self, keys: Column | str) -> Column:
        """Return the 0-based indices of the hashes in array `keys` that the filter might contain."""
        might_contain = self._passing

        @F.arrow_udf("array<int>")
        def matching_indices_udf(key_arrays: pa.Array) -> pa.Array:
            input_offsets = (
                key_arrays.offsets.to_numpy() - key_arrays.offsets[0].as_py()
            )
            flat_indices = np.flatnonzero(might_contain(key_arrays.flatten()))
            output_offsets = np.searchsorted(flat_indices, input_offsets)
            local_indices = flat_indices - np.repeat(
                input_offsets[:-1], np.diff(output_offsets)
            )
            return pa.ListArray.from_arrays(
                output_offsets.astype(np.int32), local_indices.astype(np.int32)
            )

        return matching_indices_udf(keys)
