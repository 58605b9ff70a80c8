"""Split texts into words, tokenize each distinct word once per task and reassemble the results."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tokenization uses many times its input size in memory, so process text in slices of this size.
TEXT_BYTES_PER_SLICE = 2 * 2**20
# Per-task cache size limit. Words that do not fit are recomputed on every call.
REMEMBERED_BYTES = 32 * 2**20

# Possible lead bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"
# SentencePiece encodes a space as this character.
SPACE_SYMBOL = "▁"


def build_byte_level_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents.

    Printable bytes represent themselves; the rest are assigned characters starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    alphabet = {chr(byte): byte for byte in printable}
    return alphabet | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def slice_by_size(sizes: np.ndarray, size: int) -> Iterator[slice]:
    """Group items into contiguous slices totalling about ``size``, without splitting any item."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // size, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def split_words(texts: pa.Array, can_split: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts between adjacent bytes x and y wherever ``can_split[x, y]`` is true.

    In a run of whitespace, only the last character is split from the preceding word. Returns the
    words as a zero-copy view of the texts, and the word offsets: the index of each text's first
    word, followed by the total word count. An empty text has no words.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    content = content[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    data = np.frombuffer(content, np.uint8)

    is_split = np.zeros(len(data) + 1, bool)
    is_non_space = (~np.isin(np.arange(256), list(WHITESPACE_LEAD_BYTES))).take(data)
    byte_pairs = data[:-2].astype(np.uint16) << 8 | data[1:-1]
    is_split[1:-2] = can_split.take(byte_pairs) & (
        is_non_space[1:-1] | is_non_space[2:]
    )
    # Do not split trailing whitespace based on the first byte of the next text.
    is_split[bounds - 1] = False
    is_split[bounds] = True
    splits = np.flatnonzero(is_split)
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), content
    )
    return words, np.searchsorted(splits, bounds)


def join_words(word_results: pa.ListArray, word_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate per-word lists into per-text lists, using the offsets from ``split_words``."""
    return pa.ListArray.from_arrays(
        word_results.offsets.take(word_offsets), word_results.values
    )


class WordCache:
    """Memoize a batch function over words, calling it only on distinct, uncached words."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self.compute = compute
        self.words = pa.array([], pa.large_string())
        self.results = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        # Build the hash table on this batch's words and probe it with the much larger cache.
        matches = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        is_miss = cache_indices < 0
        new_words = distinct_words.filter(is_miss)
        cache_indices[is_miss] = len(self.words) + np.arange(len(new_words))
        results = pa.concat_arrays([self.results, self.compute(new_words.to_pylist())])
        if results.nbytes + self.words.nbytes + new_words.nbytes <= REMEMBERED_BYTES:
            self.words, self.results = (
                pa.concat_arrays([self.words, new_words]),
                results,
            )
        return results.take(cache_indices[encoded.indices.to_numpy()])
