"""Encode full texts as token ids with a pretrained tokenizer."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadwright.llm.ragged import RaggedArray
from loadwright.llm.texts import dictionary_encode_words

# A tokenizer ignores whitespace if this text gives the same ids encoded whole or word by word.
WHITESPACE_PROBE = (
    " It's a  test,\tof 12 34\r\nspaces . . \n\n and \x0bbreaks\x0c: 's Été 語 語 "
)
MEMORY_BYTES = 48 << 20
MEMORY_CHUNKS = 200
WORDS_PER_BATCH = 400
MARKER = "~"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class TextEncoder:
    """Text encoder built from a ``tokenizers`` JSON file and an end-of-document id.

    No special tokens are added, and nothing is truncated or padded. If the tokenizer ignores
    whitespace, each distinct word is encoded once and cached, which gives the same ids
    several times faster. The file is read on construction, so executors need no copy of it.
    """

    def __init__(self, path: str | Path, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, with the end id appended."""
        if not self._ignores_spacing:
            return self._encode_each(_to_string_list(texts)).ended_with(self.end_id)
        codes, words = dictionary_encode_words(texts)
        word_tokens = self._encode_words(words).take(codes.values)
        return RaggedArray(
            word_tokens.offsets[codes.offsets], word_tokens.values
        ).ended_with(self.end_id)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        text_tokens, word_tokens = map(
            self._encode_each, ([WHITESPACE_PROBE], WHITESPACE_PROBE.split())
        )
        return np.array_equal(text_tokens.values, word_tokens.values)

    @cached_property
    def _memory(self) -> pa.Table:
        """Cache of token ids by word, in insertion order, so frequent words tend to come first."""
        return pa.schema({"word": pa.string(), "ids": _TOKEN_IDS_TYPE}).empty_table()

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words using the cache, which grows in chunks and is never copied in full."""
        indices = pc.index_in(self._memory["word"], value_set=words.cast(pa.string()))
        cached_ids = self._memory["ids"].filter(indices.is_valid())
        hit_indices = indices.drop_null()
        miss_indices = np.delete(np.arange(len(words)), hit_indices.to_numpy())
        new_words = words.take(miss_indices)
        batches = (
            new_words[i : i + WORDS_PER_BATCH]
            for i in range(0, len(new_words), WORDS_PER_BATCH)
        )
        new_ids = [self._encode_together(batch).to_lists() for batch in batches]
        new_ids = pa.chunked_array(new_ids, _TOKEN_IDS_TYPE).combine_chunks()

        if len(new_words):
            chunk = pa.table([new_words, new_ids], schema=self._memory.schema)
            self._memory = pa.concat_tables([self._memory, chunk])
        chunks = self._memory.to_batches()
        if self._memory.nbytes > MEMORY_BYTES or len(chunks) > MEMORY_CHUNKS:
            self._memory = pa.Table.from_batches(
                chunks[: len(chunks) // 2], self._memory.schema
            )
        combined_ids = RaggedArray.from_lists(
            pa.concat_arrays([*cached_ids.chunks, new_ids])
        )
        return combined_ids.take(
            np.argsort(np.concatenate([hit_indices.to_numpy(), miss_indices]))
        )

    def _encode_together(self, words: pa.Array) -> RaggedArray:
        """Encode words as one marker-delimited string to amortise the per-encoding overhead.

        Falls back to encoding words individually if any word's tokens include the marker id.
        """
        marker_ids, joined_ids = self._encode_each(
            [MARKER, f" {MARKER} ".join([*_to_string_list(words), ""])]
        )
        is_marker = np.isin(joined_ids, marker_ids)
        if len(marker_ids) != 1 or is_marker.sum() != len(words):
            return self._encode_each(_to_string_list(words))
        return RaggedArray(np.r_[0, np.flatnonzero(is_marker) + 1], joined_ids).where(
            ~is_marker
        )

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return RaggedArray.from_lists(
            pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        )


def _to_string_list(texts: pa.Array) -> list[str]:
    """Convert to a Python list via NumPy, which is several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()
