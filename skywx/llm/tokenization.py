"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from skywx.llm.arrays import slices_by_size
from skywx.llm.documents import sanitized_text

# Token ids are stored as little-endian unsigned 32-bit integers, readable with ``np.frombuffer``.
TOKEN_TYPE = np.dtype("<u4")
_SLICE_BYTES = 4 * 2**20
_CACHE_BYTES = 24 * 2**20
_WORDS_PER_CALL = 1024
# Pattern for a word whose only whitespace is one leading space, and the byte-level vocabulary's symbol for that space.
_PLAIN_WORD = r"^ [^\p{Z}\p{C}]+$"
_SPELLED_SPACE = "Ġ"

_BREAKS, _STOPS = " \n", ",.;:!?"
_LETTER, _BREAK, _STOP, _WIDE_SPACE = 1, 2, 3, 4
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[list(ascii_letters.encode())] = _LETTER
_BYTE_KINDS[list(_BREAKS.encode())] = _BREAK
_BYTE_KINDS[list(_STOPS.encode())] = _STOP
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_BYTE_KINDS[[0x80, 0x81, 0x9A, 0xC2]] = _WIDE_SPACE


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of ``max_tokens``; the first holds any remainder.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``. A null or empty text yields one piece
    containing only ``end_id``. Every row is treated as a document, including duplicates and rows with a null id.
    Other columns are ignored. The tokenizer file is read on the driver and shipped in the task closure.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    by_word = _is_plain_byte_level_bpe(json.loads(tokenizer_json))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = CachingEncoder(Tokenizer.from_str(tokenizer_json), by_word)
        for batch in batches:
            for chunk in slices_by_size(batch["text"], _SLICE_BYTES):
                yield batch[chunk].select(["doc_id"]).append_column(
                    "ids", encoder.encode(batch["text"][chunk])
                )
        # Spark reuses this Python worker, so release the cache's memory for later tasks.
        del encoder
        pa.default_memory_pool().release_unused()

    texts = docs.select("doc_id", sanitized_text().alias("text"))
    encoded = texts.mapInArrow(
        encode_batches, StructType([texts.schema["doc_id"]]).add("ids", "binary")
    )
    token_size = TOKEN_TYPE.itemsize
    piece = F.col("piece")
    ids = F.concat("ids", F.lit(np.array([end_id], TOKEN_TYPE).tobytes()))
    last_index = (F.length("ids") / token_size).cast("long") - 1
    first_length = last_index % max_tokens + 1
    start = F.greatest(first_length + (piece - 1) * max_tokens, F.lit(0))
    length = F.when(piece == 0, first_length).otherwise(max_tokens)
    piece_indices = F.sequence(F.lit(0), (last_index / max_tokens).cast("int"))
    pieces = encoded.withColumn("ids", ids).withColumn(
        "piece", F.explode(piece_indices)
    )
    token_ids = F.substring(
        "ids", (start * token_size + 1).cast("int"), (length * token_size).cast("int")
    )
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        token_ids.alias("token_ids"),
    )


class CachingEncoder:
    """Produces the same ids as the wrapped tokenizer, caching them per distinct word up to a memory limit."""

    def __init__(self, tokenizer: Tokenizer, by_word: bool):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # The model's internal cache outlives the model, so every task that loads one would leak worker memory.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        self._tokenizer = tokenizer
        self._by_word = by_word
        vocab = tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocab.values()) + 1, bool)
        self._opens_word[
            [
                token_id
                for token, token_id in vocab.items()
                if token.startswith(_SPELLED_SPACE)
            ]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as bytes."""
        words, word_offsets = (
            _split_into_words(texts)
            if self._by_word
            else (texts, np.arange(len(texts) + 1))
        )
        cache_indices = self._learn(words.cast(pa.string()))
        ids = self._ids.take(cache_indices)
        byte_offsets = pa.py_buffer(
            ids.offsets.to_numpy()[word_offsets] * TOKEN_TYPE.itemsize
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(texts),
            [None, byte_offsets, pa.py_buffer(ids.values.to_numpy())],
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Tokenize and cache any uncached words, and return the cache index of every word."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        num_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        self._words, id_chunks = dict_encoded.dictionary, [self._ids]
        for start in range(num_cached, len(self._words), _WORDS_PER_CALL):
            id_chunks.append(
                self._tokenize(self._words[start : start + _WORDS_PER_CALL])
            )
        self._ids = pa.concat_arrays(id_chunks)
        return dict_encoded.indices[num_cached:]

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. For speed, plain words are encoded as one string, then split at spaces."""
        is_plain = (
            pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)
            & self._by_word
        )
        texts = words.to_numpy(zero_copy_only=False)
        inputs = ["".join(texts[is_plain]), *texts[~is_plain]]
        plain_ids, *other_ids = (
            enc.ids
            for enc in self._tokenizer.encode_batch_fast(
                inputs, add_special_tokens=False
            )
        )
        ids = np.array(plain_ids, np.uint32)
        offsets = np.append(np.flatnonzero(self._opens_word[ids]), len(ids)).astype(
            np.int32
        )
        plain_first = pa.concat_arrays(
            [
                pa.ListArray.from_arrays(offsets, ids),
                pa.array(other_ids, self._ids.type),
            ]
        )
        return plain_first.take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with no tokens that span a word boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    separators = set(_BREAKS + _STOPS + _SPELLED_SPACE)
    return (
        config.get("normalizer") is None
        and "merges" in config["model"]
        and _SPELLED_SPACE in config["model"]["vocab"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            set(token["content"]) & separators
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config.get("added_tokens", [])
        )
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts only at guaranteed byte-level BPE boundaries; return the words and each text's offset into them.

    Splits occur before a run of whitespace, between a letter and punctuation in ``_STOPS``, and between a single
    newline and a letter.
    """
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    byte_kinds = _BYTE_KINDS[data]
    two_before = byte_kinds[:-2]
    before = byte_kinds[1:-1]
    after = byte_kinds[2:]
    starts_whitespace = (
        (after == _BREAK) & (data[1:-1] > ord(" ")) & (two_before != _WIDE_SPACE)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = starts_whitespace | ((before == _LETTER) & (after == _STOP))
    is_boundary[3:-1] |= (
        starts_whitespace[:-1] & (data[2:-1] == ord("\n")) & (after[1:] == _LETTER)
    )
    is_boundary[offsets - offsets[0]] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )
    return words, np.searchsorted(bounds, offsets - offsets[0])
