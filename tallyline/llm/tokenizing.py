"""Corpus-scale tokenization using a tokenizer file from the ``tokenizers`` library.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, which Spark moves
far more cheaply than arrays. Decode a value with ``numpy.frombuffer(value, TOKEN_ID_DTYPE)``.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = "<u4"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Larger text batches contain more repeated words, which are only looked up once.
TEXT_BATCH_BYTES = 4 << 20

_MEMORY_BYTES = 64 << 20
_WORDS_AT_ONCE = 256
_SENTINEL = "^"
_ID_LIST_TYPE = pa.list_(pa.uint32())
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": _ID_LIST_TYPE})
_PROBE_TEXT = " It's  one\ttwo,\n\n3 4\r\nfünf\x0b- six\x0c. "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition``, and the ``end_id`` appended to each document."""

    definition: str
    end_id: int

    @classmethod
    def load(
        cls, file_name: str, end_id: int, directory: str | None = None
    ) -> "Vocabulary":
        """Load a local tokenizer file; ``directory`` defaults to the ``TOKENIZER_DIR`` env variable."""
        path = Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        """Return the maximum token id, including ``end_id``."""
        return max(
            self.end_id, *_get_encoder(self.definition).tokenizer.get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text without truncation or added special tokens, then append ``end_id``."""
        ids, offsets = _get_encoder(self.definition).encode(texts)
        end_token = np.array([self.end_id], TOKEN_ID_DTYPE)
        return [
            np.concatenate([ids[start:stop], end_token])
            for start, stop in pairwise(offsets.tolist())
        ]


class _CachingEncoder:
    """Encoder that caches ids per word if the tokenizer drops whitespace and encodes words independently."""

    def __init__(self, definition: str) -> None:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        text_ids = self._encode_each([_PROBE_TEXT])
        word_ids = self._encode_each(_PROBE_TEXT.split())
        self._reads_words_alone = text_ids.flatten().equals(word_ids.flatten())
        (sentinel_ids,) = self._encode_each([_SENTINEL]).to_pylist()
        self._fence_id = sentinel_ids[0] if len(sentinel_ids) == 1 else -1
        self._known = _WORD_CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._reads_words_alone:
            ids = pa.concat_arrays(
                [self._encode_each([text.as_py()]) for text in texts]
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. The cache grows in chunks and is never copied in full."""
        if self._known.nbytes > _MEMORY_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            self._known = self._known.slice(0, len(self._known) // 2)
        input_indices = pc.index_in(self._known["word"], words)
        hit_indices = input_indices.drop_null().to_numpy()
        is_new = np.bincount(hit_indices, minlength=len(words)) == 0
        new_words = words.filter(is_new)
        batches = batched(new_words.to_numpy(zero_copy_only=False), _WORDS_AT_ONCE)
        new_ids = pa.concat_arrays(
            [self._encode_each([]), *map(self._encode_words, batches)]
        )
        all_ids = pa.concat_arrays(
            [*self._known["ids"].filter(input_indices.is_valid()).chunks, new_ids]
        )
        self._known = pa.concat_tables(
            [self._known, pa.table([new_words, new_ids], schema=_WORD_CACHE_SCHEMA)]
        )
        return all_ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_new)]))
        )

    def _encode_words(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode words as one sentinel-delimited text for speed, or separately on a sentinel id collision."""
        ids = self._encode_each([f" {_SENTINEL} ".join([*words, ""])]).values.to_numpy()
        sentinel_positions = np.flatnonzero(ids == self._fence_id)
        if len(sentinel_positions) != len(words):
            return self._encode_each(list(words))
        offsets = np.append(0, sentinel_positions - np.arange(len(words))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, sentinel_positions))

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return one encoder per Python process, so its word cache is reused across tasks."""
    return _CachingEncoder(definition)
