"""Words of a text: runs of characters other than the six ASCII white-space characters.

``bytes.split`` and ``bytes.lower`` follow the same two rules on UTF-8 text, white space and
case of ASCII alone, so tasks in Python and expressions in the JVM agree on every word.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL, empty and blank texts."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(inner == "", F.lit(0)).otherwise(F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).cast("long")


def lower_words(text: str | None) -> list[bytes]:
    """The words as UTF-8 bytes, A-Z lower-cased; none for a missing text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, equal on every machine."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
