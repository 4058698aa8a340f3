"""SentencePiece tokenization with the ``tokenizers`` library, validated during encoding.

In most models no piece crosses a word boundary, so a text's token ids are the concatenation of its
words' ids and each worker can encode a word once and cache it. That makes it affordable to check
every word for parity with SentencePiece and for a lossless round trip. For other models, each text
is treated as a single word.

The library uses over 100 bytes of memory per character of a word, and text without spaces, such as
Chinese, is a single word. Long words are therefore encoded in chunks, split only where the token
ids are unaffected.
"""

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import batched, groupby
from operator import eq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from casetide.llm.piece_model import MARKER, PieceModel, without_dummy_prefix
from casetide.llm.rows import with_fields
from casetide.llm.tasks import map_text_slices, ship_package

ENCODED = "token_ids array<int>, n_tokens bigint, parity boolean, round_trip boolean"
WORD = pa.struct(
    {"ids": pa.list_(pa.int32()), "parity": pa.bool_(), "round_trip": pa.bool_()}
)
SPACE = ord(" ")
SLICE_BYTES = 4 << 20
REMEMBERED_WORDS = 750_000
REMEMBERED_BYTES = 48 << 20
BATCH = 1_000
PART_CHARS = 256


def with_token_ids(
    docs_df: DataFrame, model_file: str, threads: int = 2, text: str = "text"
) -> DataFrame:
    """Tokenize each text in full, adding ``token_ids``, ``n_tokens`` and two validation flags.

    ``parity`` is true if SentencePiece produces the same ids, and ``round_trip`` is true if they
    decode back to the input. The round trip fails if the model normalises the text or the text
    contains the U+2581 marker. ``model_file`` is the local path of a unigram or BPE model. Each
    task encodes its batches on ``threads`` threads. BOS and EOS tokens are not added, and their
    literal names in the input are treated as plain text.

    Null and empty texts produce no tokens. Rows are encoded independently, without a shuffle, so
    duplicates are preserved. Other columns pass through unless an output column overwrites them.
    Empty input returns no rows.
    """
    content = _read_model(model_file)

    def encode(texts: pa.BinaryArray) -> pa.StructArray:
        return _get_codec(content, threads).encode(texts)

    return with_fields(docs_df, map_text_slices(text, ENCODED, encode, SLICE_BYTES))


def with_text(
    encoded_df: DataFrame,
    model_file: str,
    threads: int = 2,
    token_ids_col: str = "token_ids",
) -> DataFrame:
    """Decode token ids into ``text``, replacing the column if it exists.

    A null array decodes to null. Control tokens, null ids and out-of-vocabulary ids are skipped,
    and invalid UTF-8 bytes become U+FFFD.
    """
    ship_package(encoded_df.sparkSession)
    content = _read_model(model_file)

    @F.arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        return _get_codec(content, threads).decode(sequences)

    ids = F.filter(
        token_ids_col, lambda token_id: token_id.between(0, 2**31 - 1)
    ).cast("array<int>")
    return encoded_df.withColumn("text", decode(ids))


class _CheckedTokenizer:
    """A rebuilt tokenizer whose output is validated against SentencePiece."""

    def __init__(self, content: bytes):
        self.model = PieceModel.parse(content)
        self.rebuilt = self.model.tokenizer()
        self._original = SentencePieceProcessor(model_proto=content)

    def encode(self, words: Sequence[str]) -> pa.StructArray:
        """Encode each word into a ``WORD`` struct of token ids and validation flags."""
        encodings = self.rebuilt.encode_batch_fast(words, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        parity = map(eq, ids, self._original.encode(list(words), num_threads=1))
        round_trip = map(
            eq, words, self.rebuilt.decode_batch(ids, skip_special_tokens=False)
        )
        return pa.array(list(zip(ids, parity, round_trip)), WORD)


class Codec:
    """Encodes and decodes full texts, caching the encoding of each word."""

    def __init__(self, content: bytes):
        self._content = content
        self._tokenizer = _CheckedTokenizer(content)
        self._by_words = self._tokenizer.model.keeps_words_apart
        self._words = pa.array([], pa.binary())
        self._results = pa.array([], WORD)

    def encode(self, texts: pa.BinaryArray) -> pa.StructArray:
        """Encode each UTF-8 text into a struct with the ``ENCODED`` schema."""
        words, word_offsets = self._cut(texts)
        # Put cached words first so they keep their indices. Later dictionary entries are new words.
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        pa.default_memory_pool().release_unused()
        new_results = self._encode_words(dict_array.dictionary[n_cached:].to_pylist())
        results = pa.concat_arrays([self._results, *new_results])
        if n_cached < REMEMBERED_WORDS and results.nbytes < REMEMBERED_BYTES:
            self._words, self._results = dict_array.dictionary, results

        ids, *checks = results.take(dict_array.indices[n_cached:]).flatten()
        offsets = ids.offsets.to_numpy()[word_offsets]
        passed = (
            np.logical_and.reduceat(np.asarray(check), word_offsets[:-1])
            for check in checks
        )
        fields = pa.ListArray.from_arrays(offsets, ids.values), np.diff(offsets).astype(
            np.int64
        )
        return pa.StructArray.from_arrays(
            [*fields, *passed], ["token_ids", "n_tokens", "parity", "round_trip"]
        )

    def decode(self, sequences: pa.ListArray) -> pa.StringArray:
        """Decode each sequence of token ids to text."""
        texts = []
        for start in range(0, len(sequences), BATCH):
            batch = sequences[start : start + BATCH].to_pylist()
            texts += self._tokenizer.rebuilt.decode_batch([ids or [] for ids in batch])
        return pa.array(texts, pa.string(), mask=np.asarray(sequences.is_null()))

    def _cut(self, texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split texts into space-prefixed words, and return them with each text's word offsets.

        The model's dummy prefix replaces the leading space. Extra spaces or markers stay attached
        to the word because they can merge with it or with each other. A text's trailing space also
        stays attached.
        """
        prefixed_texts = pc.binary_replace_slice(texts.cast(pa.binary()), 0, 0, b" ")
        _, text_offsets, data_buffer = prefixed_texts.buffers()
        text_offsets = np.frombuffer(text_offsets, np.int32, len(texts) + 1)
        is_boundary = np.zeros(text_offsets[-1] + 1, bool)
        if self._by_words:
            data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
            after_word = (data[:-1] != SPACE) & (data[:-1] != MARKER.encode()[-1])
            is_boundary[1:-1] = (data[1:] == SPACE) & after_word
            is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), data_buffer]
        return pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ), boundaries.searchsorted(text_offsets)

    def _encode_words(
        self, prefixed_words: Iterable[bytes]
    ) -> Iterator[pa.StructArray]:
        words = (word[1:].decode(errors="replace") for word in prefixed_words)
        for is_long, group in groupby(words, lambda word: len(word) > PART_CHARS):
            if is_long:
                yield from map(self._encode_in_parts, group)
            else:
                yield from map(self._tokenizer.encode, batched(group, BATCH))

    def _encode_in_parts(self, word: str) -> pa.StructArray:
        parts = self._tokenizer.model.parts(word, PART_CHARS)
        first = self._tokenizer.encode([next(parts)])
        rest = (self._mid_word.encode(batch) for batch in batched(parts, BATCH))
        ids, *checks = pa.concat_arrays([first, *rest]).flatten()
        combined_ids = pa.ListArray.from_arrays([0, len(ids.values)], ids.values)
        passed = ([check.false_count == 0] for check in checks)
        return pa.StructArray.from_arrays([combined_ids, *passed], fields=list(WORD))

    @cached_property
    def _mid_word(self) -> _CheckedTokenizer:
        return _CheckedTokenizer(without_dummy_prefix(self._content))


def _read_model(model_file: str) -> bytes:
    """Read the model bytes and validate them on the driver before any task uses them."""
    content = Path(model_file).read_bytes()
    PieceModel.parse(content)
    return content


@lru_cache(maxsize=1)
def _get_codec(content: bytes, threads: int) -> Codec:
    # By default, the library starts one thread per machine core in every worker.
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    return Codec(content)
