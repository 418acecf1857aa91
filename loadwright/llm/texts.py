"""Handing whole texts to vectorised code, and cutting them into words there."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions.columns import column
from loadwright.llm.ragged import RaggedArray, bounded_slices, lengths_to_offsets

SLICE_BYTES = 4 << 20
# What a text counts for at least, which bounds the number of texts in a slice.
MIN_TEXT_BYTES = 512


def sanitise_text(name: str) -> Column:
    """A text column as the operators see it: null is empty, and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slices of whole texts that hold ``limit`` bytes at most, unless one text is longer.

    Freed memory is given back along the way, or a worker would hold its peak for good.
    """
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), MIN_TEXT_BYTES)
    for part in bounded_slices(sizes, limit):
        yield part
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_arrow_udf(
    compute: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A column function that works on Arrow arrays.

    It is declared non-deterministic only so that the optimizer never evaluates it twice.
    """

    def on_arrays(*arrays: pa.Array) -> pa.Array:
        return compute(*arrays)

    return F.arrow_udf(on_arrays, result_type).asNondeterministic()


def map_texts(
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """One value for each text of a column; ``compute`` gets one bounded slice at a time."""

    def sliced(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[part]) for part in iter_text_slices(texts, limit)]
        )

    return make_arrow_udf(sliced, result_type)(sanitise_text(text))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Arrays of equal length as the fields of a struct."""
    return pa.record_batch(fields).to_struct_array()


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The offsets of each text's words, and all words: the runs between ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(pieces.value_lengths().to_numpy())
    if filled.all():
        return offsets, words
    return offsets - np.searchsorted(np.flatnonzero(~filled), offsets), words.filter(
        filled
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Each text's words as positions in the array of distinct words, and that array.

    Whatever depends on the word alone can then be worked out once for each distinct word.
    """
    offsets, words = split_words(texts)
    coded = words.dictionary_encode()
    return RaggedArray(offsets, coded.indices.to_numpy()), coded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each word."""
    raw = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(words))


def encode_word_suffixes(words: pa.Array, length: int) -> np.ndarray:
    """The last bytes of each word, read as one number."""
    raw = RaggedArray.from_binary(words)
    endings = np.zeros(len(words), np.int64)
    for back in range(1, length + 1):
        long_enough = raw.lengths >= back
        byte = raw.values[raw.offsets[1:][long_enough] - back]
        endings[long_enough] |= byte.astype(np.int64) << 8 * (back - 1)
    return endings


def lookup_word_indices(words: pa.Array, known: pa.Array) -> np.ndarray:
    """Where each of some distinct words stands among many known distinct ones, or -1."""
    found = (
        pc.index_in(known, value_set=words.cast(known.type)).fill_null(-1).to_numpy()
    )
    positions = np.full(len(words), -1)
    positions[found[found >= 0]] = np.flatnonzero(found >= 0)
    return positions
