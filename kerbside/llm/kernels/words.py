"""Vectorised word tokenisation, with words stored as offsets into a shared buffer."""

import string
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbside.llm.kernels.arrays import flatten_bytes, mix64, concat_ranges

# Byte translation tables. Any byte mapped to a space acts as a word delimiter.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE_TABLE = WHITESPACE_TABLE.lower()
NO_PUNCTUATION_TABLE = LOWER_CASE_TABLE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)
# Matches the seed of Spark's `xxhash64`, so that digests can be reproduced in SQL.
HASH_SEED = 42

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class TokenisedTexts:
    """A batch of texts split into words. Word indices span the batch, and text `t` covers `bounds[t]:bounds[t + 1]`.

    `spaced` stores each word prefixed with a single space, with word `w` at `edges[w]:edges[w + 1]`.
    `raw` stores the original texts, with word `w` starting at byte offset `origins[w]`.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE):
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        padded = pc.binary_join_element_wise(
            empty, texts.cast(pa.large_binary()).fill_null(b""), space
        )
        self.raw, self.offsets = flatten_bytes(padded)
        data = np.frombuffer(self.raw.translate(translation_table), np.uint8)
        is_word_byte = data != _SPACE
        precedes_word = np.append(is_word_byte[1:] > is_word_byte[:-1], False)[
            : len(data)
        ]
        self.origins = np.flatnonzero(precedes_word) + 1
        self.bounds = np.searchsorted(self.origins, self.offsets)
        self.counts = np.diff(self.bounds)
        data = data[is_word_byte | precedes_word]
        self.spaced = data.tobytes()
        self.edges = np.append(np.flatnonzero(data == _SPACE), len(data))

    def __len__(self) -> int:
        return len(self.origins)

    def sizes(self) -> np.ndarray:
        return np.diff(self.edges) - 1

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the words in each range, joined by single spaces."""
        return map(
            self.spaced.__getitem__,
            map(slice, (self.edges[starts] + 1).data, self.edges[stops].data),
        )

    def digests(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the XXH64 digest of each phrase."""
        digests = map(
            xxhash.xxh64_intdigest, self.phrases(starts, stops), repeat(HASH_SEED)
        )
        return np.fromiter(digests, np.uint64, len(starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words of up to 16 bytes, the common case, are hashed as two integers."""
        uint64_view = np.ndarray(
            len(self.spaced) + 1, "<u8", self.spaced + bytes(8), strides=1
        )
        starts, sizes = self.edges[:-1] + 1, self.sizes()
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)
        over_8 = np.flatnonzero(sizes > 8)
        hashes[over_8] = mix64(hashes[over_8]) ^ (
            uint64_view[starts[over_8] + 8]
            & _LOW_BYTE_MASKS[np.minimum(sizes[over_8] - 8, 8)]
        )
        over_16 = over_8[sizes[over_8] > 16]
        hashes[over_16] = self.digests(over_16, over_16 + 1)
        return mix64(hashes)

    def dictionary(
        self, offsets: np.ndarray | None = None
    ) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, or the byte ranges between `offsets` if given. Returns indices and distinct values."""
        offsets = self.edges if offsets is None else offsets
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.spaced)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary
