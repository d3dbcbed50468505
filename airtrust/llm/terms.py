"""Vectorized byte-level tokenization and term counting, without creating a Python object per term."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 8 * 2**20


def _build_translation_table(ascii_term_chars: str) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps non-term ASCII bytes to spaces."""
    table = bytes(
        byte if byte > 0x7F or chr(byte) in ascii_term_chars else ord(" ")
        for byte in range(256)
    )
    return table.lower()


LETTERS = _build_translation_table(string.ascii_letters)
LETTERS_AND_DIGITS = _build_translation_table(string.ascii_letters + string.digits)


@dataclass(frozen=True)
class TermCounts:
    """Sparse document-term matrix in COO format, sorted by term, then by row.

    Each entry means that ``terms[term]`` occurs ``count`` times in the text at index ``row``.
    """

    terms: pa.Array
    term: np.ndarray
    row: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "TermCounts":
        """Count the terms in ``texts``, which must be a non-empty array of UTF-8 bytes without nulls."""
        tokens = pc.ascii_split_whitespace(_translate_bytes(texts, translation_table))
        is_term = pc.not_equal(tokens.values, "")
        encoded = tokens.values.filter(is_term).dictionary_encode()
        row_indices = pc.list_parent_indices(tokens).filter(is_term).to_numpy()
        keys, counts = np.unique(
            encoded.indices.to_numpy().astype(np.int64) * len(texts) + row_indices,
            return_counts=True,
        )
        return cls(
            encoded.dictionary.cast(pa.binary()), *np.divmod(keys, len(texts)), counts
        )


def _translate_bytes(texts: pa.Array, translation_table: bytes) -> pa.Array:
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    text_bytes = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    buffers = pa.py_buffer(offsets - offsets[0]), pa.py_buffer(
        text_bytes.translate(translation_table)
    )
    return pa.LargeStringArray.from_buffers(len(texts), *buffers)


def rechunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized chunks of up to roughly ``chunk_bytes`` of ``text``. Rows are never split."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        split_offsets = np.linspace(
            0, end_offsets[-1], end_offsets[-1] // chunk_bytes + 2
        )[1:-1]
        boundaries = np.unique(
            [0, *np.searchsorted(end_offsets, split_offsets), len(batch)]
        )
        yield from (
            batch[start:stop] for start, stop in zip(boundaries, boundaries[1:])
        )
