"""Quality rules from compression: repetitive and incompressible texts go.

A text is compressed with zstandard, as a whole and in fixed chunks.  Ordinary prose
shrinks to a ratio that depends on its length, since a longer text repeats more of
itself; each length band has its own lowest and highest ratio.  A ratio below the band
means a text that repeats itself, one above it noise such as keys or encoded data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from curbside.llm.words import Words, mix, slices, windows
from curbside.sources.tables import read_table

#: Bytes up to which a band holds, lowest and highest compressed size per byte.
BANDS = (
    (512, 0.30, 1.00),
    (2048, 0.30, 0.90),
    (8192, 0.25, 0.75),
    (32768, 0.20, 0.72),
    (float("inf"), 0.15, 0.72),
)
CHUNK_BYTES = 4096
#: A text goes when more than this share of its chunks is out of the band.
BAD_CHUNKS = 0.5

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, ratio double, "
          "bad_chunk_share double")


def in_band(n_bytes: int, ratio: float) -> bool:
    low, high = next((low, high) for upto, low, high in BANDS if n_bytes <= upto)
    return low <= ratio <= high


def compression(data: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Compressed size per byte, and the share of chunks outside their band.

    The last chunk ends with the text and reaches back to full length, so that every byte
    is in a chunk.  A text shorter than a chunk is one.
    """
    if not data:
        return 1.0, 0.0
    ratio = len(packer.compress(data)) / len(data)
    if len(data) <= CHUNK_BYTES:
        return ratio, float(not in_band(len(data), ratio))
    starts = [*range(0, len(data) - CHUNK_BYTES, CHUNK_BYTES), len(data) - CHUNK_BYTES]
    bad = sum(not in_band(CHUNK_BYTES, len(packer.compress(data[i:i + CHUNK_BYTES])) / CHUNK_BYTES) for i in starts)
    return ratio, bad / len(starts)


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def repeated_words(words: Words) -> np.ndarray:
    """Words of each text that lie in a three-word window found there twice or more."""
    text = words.text_of()
    if len(text) < 3:
        return np.zeros(len(words.first) - 1, np.int64)
    runs = mix(windows(words.hashes, 3) + text[:-2].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    runs_in_one_text = np.flatnonzero(text[:-2] == text[2:])
    _, which, counts = np.unique(runs[runs_in_one_text], return_inverse=True, return_counts=True)
    again = runs_in_one_text[counts[which] > 1]
    covered = np.zeros(len(text), bool)
    for k in range(3):
        covered[again + k] = True
    return np.bincount(text[covered], minlength=len(words.first) - 1)


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        ids = batch.column(0)
        for first, encoded in slices(batch.column(1)):
            words = Words(encoded)
            n_words = np.diff(words.first)
            starts_char = (words.data & 0xC0) != 0x80
            repeats = repeated_words(words)
            failed = (n_words < 50) | (100 * repeats > 50 * n_words)
            pressed = [compression(e, packer) for e in encoded]
            good = np.array([in_band(len(e), ratio) and bad <= BAD_CHUNKS
                             for e, (ratio, bad) in zip(encoded, pressed)], bool)
            yield pa.RecordBatch.from_arrays([
                ids.slice(first, len(encoded)), pa.array(n_words),
                pa.array(per_text(starts_char & words.inside, words.bounds)),
                pa.array(per_text(_SYMBOLS[words.data], words.bounds)),
                pa.array([repeated_lines(e) for e in encoded], pa.int64()), pa.array(repeats),
                pa.array(failed), pa.array(~failed & good),
                pa.array([p[0] for p in pressed]), pa.array([p[1] for p in pressed]),
            ], names=[part.split()[0] for part in SCHEMA.split(", ")])


def compression_bands(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its word and symbol counts, its compression and whether it stays.

    Counts are those of the whole text: words, their code points, markup symbols, lines
    equal to an earlier one, and words in three-word windows that occur again.  A text
    of under 50 words, or with over half of its words in repeated windows, fails before
    its compression is looked at.  Null and empty texts have no words and fail; repeated
    rows are judged alike, each on its own; other columns are not read.
    """
    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(_measure, SCHEMA)


def document_compression(spark: SparkSession, root: str) -> DataFrame:
    """Compression bands of the documents table."""
    return compression_bands(read_table(spark, root, "documents"))
