"""Text tokenization using a Hugging Face ``tokenizers`` vocabulary file."""

import os
import secrets
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hearthbook.llm.arrays import Ragged, lengths_to_bounds
from hearthbook.llm.tasks import iter_chunks
from hearthbook.llm.text import SPACE, hash_spans

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Limit the vocabulary file size because it is broadcast to executors.
MAX_VOCABULARY_BYTES = 64 * 2**20

_CHUNK_BYTES = 4 * 2**20
_CHUNK_ROWS = 2**14
_WORDS_PER_CALL = 256
_MAX_REMEMBERED_BYTES = 24 * 2**20
_BUCKETS = 2**23

# Tokenizers encode the segments between special tokens independently. This one is random so that
# it does not collide with input text.
_SEPARATOR = f"\0{secrets.token_urlsafe(9)}"

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PUNCTUATION = b".,"

# Covers the edge cases where splitting into words could change a tokenizer's output.
_PROBE_TEXT = (
    "One, two. It's  3.5 km,x.y\n\nÉté \t of the (a.b), mp3 New York...  end\nline \n"
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the EOS token ID appended to every document."""

    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Self:
        """Load and broadcast a tokenizer JSON file. Only the driver needs access to ``path``."""
        if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
        definition = Path(path).read_text(encoding="utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), max_token_id + 1, end_id)

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can represent every token ID."""
        return np.min_scalar_type(self.size - 1)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, Ragged]]:
        """Tokenize ``data``, yielding ``doc_id`` and token IDs in chunks of a few megabytes."""
        encoder = _get_word_encoder(self.definition.value, self.dtype)
        for chunk in iter_chunks(batches, _CHUNK_BYTES, _CHUNK_ROWS):
            token_ids = encoder.encode(Ragged.from_arrow(chunk["data"]))
            ids_with_eos = np.insert(
                token_ids.values, token_ids.bounds[1:], self.end_id
            )
            yield chunk["doc_id"], Ragged(
                ids_with_eos, lengths_to_bounds(token_ids.lengths + 1)
            )


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class WordEncoder:
    """Tokenizer wrapper that encodes whole texts by caching the token IDs of each distinct word.

    This is correct for tokenizers that pre-tokenize on whitespace and punctuation before merging,
    such as byte-level BPE. If word-level encoding changes the output for a probe text, the encoder
    falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str, dtype: np.dtype):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.add_special_tokens([_SEPARATOR])
        self._tokenizer, self._dtype = tokenizer, dtype
        self._forget()
        self._by_words = True
        word_level_ids = self.encode(
            Ragged.from_arrow(pa.array([_PROBE_TEXT.encode()]))
        )
        self._by_words = np.array_equal(
            word_level_ids.values, self._ask([_PROBE_TEXT.encode()]).values
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token IDs of each UTF-8 text, without adding special tokens."""
        boundaries = (
            _find_word_boundaries(texts) if self._by_words else np.unique(texts.bounds)
        )
        words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        token_ids = Ragged.from_arrow(ids_per_word).view(self._dtype)
        return Ragged(
            token_ids.values,
            token_ids.bounds[np.searchsorted(boundaries, texts.bounds)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct words, tokenizing and caching any cache misses.

        Entries are located by hash, then compared with the word to detect collisions.
        """
        if self._words.n_bytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        word_bytes = Ragged.from_arrow(words)
        buckets = (
            hash_spans(word_bytes.values, word_bytes.bounds[:-1], word_bytes.bounds[1:])
            % _BUCKETS
        )
        rows = self._row_by_bucket[buckets]
        cache_misses = np.flatnonzero(pc.not_equal(self._words.take(rows), words))
        new_words = words.take(cache_misses)
        self._ids.extend(self._ask(new_words.to_pylist()))
        rows[cache_misses] = self._words.extend(Ragged.from_arrow(new_words))
        self._row_by_bucket[buckets[cache_misses]] = rows[cache_misses]
        return self._ids.take(rows)

    def _forget(self) -> None:
        self._words, self._ids = _AppendOnlyBuffer(), _AppendOnlyBuffer()
        self._row_by_bucket = np.zeros(_BUCKETS, np.int32)

    def _ask(self, words: list[bytes]) -> Ragged:
        """Tokenize words in batches, joining each batch into one separator-delimited string."""
        token_ids = array("I")
        for start in range(0, len(words), _WORDS_PER_CALL):
            text = _SEPARATOR.encode().join(
                [*words[start : start + _WORDS_PER_CALL], b""]
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text.decode(errors="replace")], add_special_tokens=False
            )
            token_ids.fromlist(encoding.ids)
        separator_indices = np.flatnonzero(
            np.asarray(token_ids) == self._tokenizer.token_to_id(_SEPARATOR)
        )
        lengths = np.diff(separator_indices, prepend=-1) - 1
        return Ragged(
            np.delete(token_ids, separator_indices).astype(self._dtype),
            lengths_to_bounds(lengths),
        )


class _AppendOnlyBuffer:
    """A buffer of byte strings that appends without copying existing rows. Row 0 is empty."""

    def __init__(self):
        self._values = bytearray()
        self._bounds = array("q", [0, 0])

    @property
    def n_bytes(self) -> int:
        return len(self._values)

    def extend(self, rows: Ragged) -> np.ndarray:
        """Append the rows and return their indices."""
        row_indices = len(self._bounds) - 1 + np.arange(len(rows))
        self._bounds.frombytes(
            (rows.view(np.uint8).bounds[1:] + self.n_bytes).tobytes()
        )
        self._values += rows.values.tobytes()
        return row_indices

    def take(self, rows: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._values)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self._bounds) - 1, buffers
        ).take(rows)


@lru_cache(maxsize=1)
def _get_word_encoder(definition: str, dtype: np.dtype) -> WordEncoder:
    """Return the worker process's encoder, so that its word cache is reused across tasks."""
    # Disable tokenizer parallelism by default because each Spark task has a single core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition, dtype)


def _find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets at which to split the texts into words.

    Splits occur at text boundaries, at the space or newline directly before a word, and at a
    period, comma or digit that follows a lowercase ASCII letter.
    """
    prev_bytes = texts.values[:-1]
    next_bytes = texts.values[1:]
    is_word_start = ((prev_bytes == SPACE) | (prev_bytes == ord("\n"))) & (
        next_bytes > SPACE
    )
    for lead_byte in _SPACE_LEAD_BYTES:
        is_word_start &= next_bytes != lead_byte
    follows_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[: len(prev_bytes)] = is_word_start
    # Trailing whitespace in one text does not start the first word of the next text.
    is_boundary[texts.bounds[texts.bounds > 0] - 1] = False
    is_digit_or_punct = (next_bytes >= ord("0")) & (next_bytes <= ord("9"))
    for punct_byte in _PUNCTUATION:
        is_digit_or_punct |= next_bytes == punct_byte
    is_boundary[1:-1] |= follows_letter & is_digit_or_punct
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
