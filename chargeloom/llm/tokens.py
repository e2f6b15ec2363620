"""Byte-level BPE tokenization that encodes each distinct chunk of text only once.

The tokenizer splits text into pre-tokens and encodes each independently. A pre-token never spans
the boundary from a visible character to whitespace, or from a letter or digit to a period or comma.
Chunks split at these boundaries therefore have the same token ids in any context, and they cache
well because a corpus repeats a small set of chunks many times.
"""

import json
import os
import re
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chargeloom.llm.batches import Ragged, text_bytes
from chargeloom.llm.words import byte_classes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Per-worker token id cache limits: the number of chunks (about 30 MB in total) and bytes per chunk.
_REMEMBERED_CHUNKS = 690_000
_MAX_CACHED_CHUNK_BYTES = 24

_CHUNKS_PER_CALL = 128

_SPACE, _STOP, _ALPHANUMERIC, _SIGN, _LETTER_LEAD = range(1, 6)
_BYTE_CLASSES = byte_classes(
    r"[ \t\r\n]", r"[.,]", r"[0-9A-Za-z]", r"[!-~]", r"[\xC3-\xDF]"
)


@dataclass(frozen=True)
class EncodedBatch:
    """A batch of chunked texts: text i consists of chunks ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    chunk_bytes: Ragged
    chunk_ids: Ragged

    @property
    def ids(self) -> Ragged:
        """The token ids of each text."""
        return Ragged(self.chunk_ids.values, self.chunk_ids.bounds[self.bounds])


class Encoder:
    """A tokenizer for Spark tasks, loaded from ``path`` or by default from ``$TOKENIZER_DIR``.

    The file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        definition = file.read_text(encoding="utf-8")
        if not _supports_chunked_encoding(json.loads(definition)):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode each text into token ids without adding special tokens."""
        content = text_bytes(texts)
        chunks = Ragged(content.values, _chunk_bounds(content))
        dict_encoded = chunks.to_binary().dictionary_encode()
        packed = text_bytes(
            self._lexicon()
            .packed_ids(dict_encoded.dictionary)
            .take(dict_encoded.indices)
        )
        ids = Ragged(packed.values.view(ID_TYPE), packed.bounds // ID_TYPE.itemsize)
        return EncodedBatch(np.searchsorted(chunks.bounds, content.bounds), chunks, ids)

    def _lexicon(self) -> "_Lexicon":
        # Workers reuse their copy of a broadcast value across tasks, so anything added to it persists.
        worker_state = self._shared.value
        if "lexicon" not in worker_state:
            worker_state["lexicon"] = _Lexicon(worker_state["definition"])
        return worker_state["lexicon"]


class _Lexicon:
    """A tokenizer with a cache of token ids by chunk, stored in two Arrow arrays."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._sizes = _token_sizes(self._tokenizer)
        self._memory = _encode_chunks(self._tokenizer, self._sizes, [])

    def packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``chunks``, packed as bytes."""
        hits = self._memory.filter(pc.is_in(self._memory["chunk"], chunks))
        misses = chunks.filter(pc.invert(pc.is_in(chunks, hits["chunk"])))
        encoded = _encode_chunks(self._tokenizer, self._sizes, misses.to_pylist())
        cacheable = encoded.filter(
            pc.less_equal(pc.binary_length(encoded["chunk"]), _MAX_CACHED_CHUNK_BYTES)
        )
        to_cache = cacheable[: _REMEMBERED_CHUNKS - self._memory.num_rows]
        if to_cache.num_rows:
            self._memory = pa.concat_batches([self._memory, to_cache])
        entries = pa.concat_batches([hits, encoded])
        return entries["ids"].take(pc.index_in(chunks, entries["chunk"]))


def _chunk_bounds(content: Ragged) -> np.ndarray:
    classes = np.frombuffer(content.values.tobytes().translate(_BYTE_CLASSES), np.uint8)
    ends_visible = (classes >= _STOP) & (classes <= _SIGN)
    ends_visible[1:] |= classes[:-1] == _LETTER_LEAD
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & (classes[1:] == _SPACE)
    is_boundary[1:-1] |= (classes[:-1] == _ALPHANUMERIC) & (classes[1:] == _STOP)
    is_boundary[content.bounds] = True
    return np.flatnonzero(is_boundary)


def _encode_chunks(
    tokenizer: Tokenizer, token_sizes: np.ndarray, chunks: list[bytes]
) -> pa.RecordBatch:
    """Return each ``chunk`` with its packed ``ids``, batching chunks that are safe to concatenate."""
    batchable, standalone = [], []
    for chunk in chunks:
        (
            batchable if chunk[0] in b" \n" and 0x20 < chunk[-1] < 0x7F else standalone
        ).append(chunk)
    texts = chain(map(b"".join, batched(batchable, _CHUNKS_PER_CALL)), standalone)
    encodings = (
        tokenizer.encode(text.decode(), add_special_tokens=False) for text in texts
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
    )
    ordered = batchable + standalone
    chunk_ends = np.cumsum([0, *map(len, ordered)])
    bounds = np.searchsorted(np.cumsum(token_sizes[ids]), chunk_ends, side="right")
    packed = Ragged(ids, bounds).to_binary()
    return pa.record_batch(
        {"chunk": pa.array(ordered, pa.large_binary()), "ids": packed}
    )


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id; the vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes


def _supports_chunked_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            definition[step] for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in definition["added_tokens"]
        )
    )
