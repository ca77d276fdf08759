"""Tokenize documents and split long ones into pieces."""

import json
import os
import string
from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loadloom.llm.batches import map_chunks, lengths_to_offsets, concat_ranges
from loadloom.llm.documents import select_id_and_text

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_CHUNK_BYTES = 2**20
_MAX_CACHED_UNITS = 500_000
_UNITS_PER_CALL = 256

# The lowercasing word tokenizer config for which `_WordEncoder` produces exact ids.
_WORD_END = "</w>"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_SPECIAL_TOKENS = {"<|startoftext|>", "<|endoftext|>"}

_OTHER, _SPACE, _PUNCTUATION, _SMALL, _CAPITAL = range(5)
_CHAR_CLASS_MEMBERS = {
    _SPACE: string.whitespace,
    _PUNCTUATION: string.punctuation.replace("|", ""),
    _SMALL: string.ascii_lowercase + string.digits,
    _CAPITAL: string.ascii_uppercase,
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for char_class, members in _CHAR_CLASS_MEMBERS.items()
            if chr(byte) in members
        ),
        _OTHER,
    )
    for byte in range(256)
)


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 4096,
    eos_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). The tokenizer is a ``tokenizers``
    file, loaded from TOKENIZER_DIR by default. It is read on the driver and shipped with the tasks.

    Null or empty text yields one piece containing only ``eos_id``. Duplicate rows and rows with a
    null ``doc_id`` are each tokenized. Other columns are ignored, and empty input returns no rows.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    splitter = _PieceSplitter(Path(path).read_text("utf-8"), capacity, eos_id)
    return map_chunks(select_id_and_text(docs), splitter, _PIECE_SCHEMA, _CHUNK_BYTES)


def create_encoder(tokenizer_json: str) -> "_Encoder":
    """Return the fastest encoder that exactly reproduces the ids of the given tokenizer."""
    config = json.loads(tokenizer_json)
    is_word_tokenizer = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and {token["content"] for token in config["added_tokens"]}
        <= _WORD_SPECIAL_TOKENS
    )
    return (_WordEncoder if is_word_tokenizer else _Encoder)(tokenizer_json)


class _Encoder:
    def __init__(self, tokenizer_json: str):
        # Each task has one core, so prevent the library from starting a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, np.fromiter(map(len, encodings), np.int64)


class _WordEncoder(_Encoder):
    """An encoder that caches token ids per distinct word, making it several times faster.

    Tokens never cross whitespace or a letter-to-punctuation boundary, so the ids of a text are the
    concatenated ids of its pre-tokenized units.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        # Units never contain a newline, so it is safe to use as a separator token.
        self.tokenizer.add_special_tokens(["\n"])
        self.separator = self.tokenizer.token_to_id("\n")
        self.forget()

    def forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.ids, self.offsets = array("I"), array("q", [0])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if (
            len(self.slots) > _MAX_CACHED_UNITS
            or len(self.ids) > 16 * _MAX_CACHED_UNITS
        ):
            self.forget()
        units, unit_offsets = _pretokenize(texts)
        encoded = units.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        slots = np.fromiter(
            map(self.slots.get, distinct, repeat(-1)), np.int64, len(distinct)
        )
        misses = np.flatnonzero(slots < 0)
        is_lower_alpha = np.array(
            [unit.isalpha() and unit.islower() for unit in distinct[misses]], bool
        )
        for indices, cache_units in (
            (misses[is_lower_alpha], self.learn_plain),
            (misses[~is_lower_alpha], self.learn),
        ):
            slots[indices] = new_slots = range(
                len(self.slots), len(self.slots) + len(indices)
            )
            self.slots.update(zip(distinct[indices], new_slots))
            cache_units(distinct[indices])

        slots = slots[encoded.indices.to_numpy()]
        offsets = np.array(self.offsets)
        lengths = np.diff(offsets)[slots]
        ids = np.array(self.ids)[concat_ranges(offsets[slots], lengths)]
        return ids, np.diff(lengths_to_offsets(lengths)[unit_offsets])

    def learn_plain(self, units: np.ndarray) -> None:
        """Tokenize and cache a-z words directly, as they need no normalization or splitting."""
        tokenize = self.tokenizer.model.tokenize
        for unit in units:
            self.ids.extend([token.id for token in tokenize(unit.decode())])
            self.offsets.append(len(self.ids))

    def learn(self, units: np.ndarray) -> None:
        for batch in batched(units, _UNITS_PER_CALL):
            ids, _ = super().encode([(b"\n".join(batch) + b"\n").decode()])
            is_separator = ids == self.separator
            ends = np.flatnonzero(is_separator) - np.arange(len(batch)) + len(self.ids)
            self.offsets.frombytes(ends.tobytes())
            self.ids.frombytes(ids[~is_separator].tobytes())


def _pretokenize(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and before punctuation, returning the units and per-text offsets.

    A word-initial ASCII capital is lowercased unless a combining mark might follow it.
    """
    encoded = [f" {text} ".encode() for text in texts]
    joined = bytearray().join(encoded)
    content = np.frombuffer(joined, np.uint8)
    char_classes = np.frombuffer(joined.translate(_BYTE_CLASS_TABLE), np.uint8)
    capitals = np.flatnonzero(char_classes == _CAPITAL)
    should_lowercase = (char_classes[capitals - 1] == _SPACE) & (
        content[capitals + 1] < 128
    )
    content[capitals[should_lowercase]] += ord("a") - ord("A")

    prev_class = char_classes[:-1]
    next_class = char_classes[1:]
    is_boundary = (prev_class >= _SMALL) & (next_class == _PUNCTUATION)
    starts = (
        np.flatnonzero(is_boundary | (prev_class == _SPACE) & (next_class != _SPACE))
        + 1
    )
    ends = (
        np.flatnonzero(is_boundary | (prev_class != _SPACE) & (next_class == _SPACE))
        + 1
    )
    buffers = [
        None,
        *map(
            pa.py_buffer,
            (lengths_to_offsets(ends - starts), content[char_classes != _SPACE]),
        ),
    ]
    units = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return units, np.searchsorted(
        starts, lengths_to_offsets([len(text) for text in encoded])
    )


@dataclass
class _PieceSplitter:
    definition: str
    capacity: int
    end_id: int

    @cached_property
    def encoder(self) -> _Encoder:
        return create_encoder(self.definition)

    def __call__(self, chunk: pa.RecordBatch) -> dict:
        ids, counts = self.encoder.encode(chunk["text"].to_pylist())
        ids = np.insert(ids, np.cumsum(counts), self.end_id).astype("<u4")
        counts = counts + 1
        n_pieces = -(-counts // self.capacity)
        rows = np.repeat(np.arange(len(counts)), n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        starts = piece_indices * self.capacity
        lengths = np.minimum(counts[rows] - starts, self.capacity)
        buffers = [
            None,
            pa.py_buffer(ids.itemsize * lengths_to_offsets(lengths)),
            pa.py_buffer(ids),
        ]
        return {
            "doc_id": chunk["doc_id"].take(rows),
            "piece": piece_indices,
            "start": starts,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
                pa.binary()
            ),
        }
