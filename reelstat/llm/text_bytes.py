"""The bytes of a batch of texts as one array, for vectorised features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text whose features are computed together; a longer text is taken alone.
BYTES_AT_ONCE = 1 << 20


def text_bytes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of consecutive texts as (bytes, offsets); a null text has no bytes.

    ``offsets`` has one entry more than the run has texts.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BYTES_AT_ONCE, "right")) - 1)
        yield data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end
