"""Whole Arrow batches of texts cut into words at the speed of numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
#: Every ASCII character but digits and letters.
ASCII_NON_WORD = bytes(b for b in range(128) if not chr(b).isalnum())


def byte_map(separators: bytes) -> bytes:
    """A table for ``bytes.translate``: A-Z in lower case, separators as spaces."""
    table = bytearray(bytes(range(256)).lower())
    for b in separators:
        table[b] = 32
    return bytes(table)


class Words(NamedTuple):
    """The words of several texts: word ``k`` is ``distinct[codes[k]]``; text ``i`` has
    the words ``bounds[i]:bounds[i + 1]``."""

    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string()) if texts.type != pa.large_string() else texts
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or at[0] == at[-1]:
        return memoryview(b""), np.zeros(len(texts) + 1, np.int64)
    return memoryview(texts.buffers()[2])[at[0] : at[-1]], at - at[0]


def separated(data: bytes, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts whose only separator is a space: their bytes without any space,
    where each word begins in them, and how many words precede each text."""
    chars = np.frombuffer(data, np.uint8)
    inside = chars != 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < len(chars)]
    begins[heads] = inside[heads]
    bounds = np.searchsorted(np.flatnonzero(begins), at)
    return chars[inside], np.flatnonzero(begins[inside]), bounds


def cut_words(texts: pa.Array, table: bytes) -> Words:
    """Words of each text after ``table`` (from :func:`byte_map`) has been applied."""
    data, at = text_bytes(texts)
    chars, starts, bounds = separated(data.tobytes().translate(table), at)
    offsets = np.append(starts, len(chars)).astype(np.int64)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(chars)]
    ).dictionary_encode()
    return Words(words.indices.to_numpy(zero_copy_only=False), words.dictionary, bounds)


def by_size(batches: Iterable[pa.RecordBatch], text: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text (a longer text comes alone)."""
    for batch in batches:
        _, at = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds; 0 where there are none."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[bounds[1:]] - total[bounds[:-1]]


def cut_chunks(texts: pa.Array) -> Words:
    """Cuts texts before each single space between two visible characters.

    No piece of a byte-level BPE spans such a cut, so its tokens can be found chunk by chunk.
    Bytes beyond ASCII count as visible only in letters of Latin-1; elsewhere they might be
    wide spaces, and chunks are just longer."""
    data, at = text_bytes(texts)
    chars = np.concatenate([[0, 0], np.frombuffer(data, np.uint8), [0]]).astype(np.uint8)
    before, here, after = chars[1:-2], chars[2:-1], chars[3:]
    visible = ((before > 32) & (before < 128) | (chars[:-3] == 0xC3)) & ((after > 32) & (after < 128) | (after == 0xC3))
    cut = (here == 32) & visible
    cut[at[:-1][at[:-1] < len(here)]] = True
    starts = np.flatnonzero(cut)
    chunks = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(here)).astype(np.int64)), pa.py_buffer(data)]
    ).dictionary_encode()
    return Words(chunks.indices.to_numpy(zero_copy_only=False), chunks.dictionary, np.searchsorted(starts, at))


def spread(values: np.ndarray, size: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The values of item ``codes[0]``, then those of ``codes[1]``, and so on, where the items'
    values lie in a row and ``size`` says how many each has."""
    starts, count = (np.cumsum(size) - size)[codes], size[codes]
    return values[np.arange(count.sum()) + np.repeat(starts - np.cumsum(count) + count, count)]
