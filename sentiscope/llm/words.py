"""Words of whole texts as integer codes, by Arrow kernels."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: What stands between words, once A-Z are in lower case: any ASCII character but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def coded_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of all texts in a row as places in a list of distinct words, that list, and where each text's words begin (with the end at last).

    Only A-Z are put in lower case. A null text has no words.
    """
    # Kernels for strings read a sliced array from the wrong place, so it is copied first.
    whole = pc.fill_null(texts, "").cast(pa.large_string()).take(pa.array(np.arange(len(texts))))
    lists = pc.split_pattern_regex(pc.ascii_lower(whole), pattern=BETWEEN)
    coded = pc.list_flatten(lists).dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary
    # A text that begins or ends between words has an empty piece there.
    empty = pc.index(distinct, pa.scalar("", pa.large_string())).as_py()
    real = codes != empty
    return codes[real], distinct, np.append(0, np.cumsum(real))[lists.offsets.to_numpy()]


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(np.array(distinct.to_pylist(), dtype=object), categorize=False) if len(distinct) else np.zeros(0, np.uint64)
