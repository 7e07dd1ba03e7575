"""Words of many texts at once, as hashes in one array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text starts among them (and the last ends).

    Words are runs of letters and digits in lower case; a null text has none.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pN]+", " ")
    words = pc.split_pattern(pc.ascii_trim_whitespace(plain), " ")
    coded = words.flatten().dictionary_encode()
    known = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], dtype=np.uint64)
    starts = np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy())))
    return known[coded.indices.to_numpy()], starts
