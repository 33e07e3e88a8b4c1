"""Text scored by how well it compresses after dictionaries of known kinds.

A compressor primed with raw text of one kind encodes more text of that kind in
fewer bytes.  Texts are compressed in slices, each primed afresh, so that a
long text is judged over its whole length by the dictionaries and not by what
it has said before.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import zstandard as zstd

_SETTINGS = {"strategy": zstd.STRATEGY_LAZY, "min_match": 3, "window_log": 17, "hash_log": 16,
             "chain_log": 16, "search_log": 3, "target_length": 8,
             "write_content_size": False, "write_checksum": False, "write_dict_id": False}
#: Ahead of each slice: gives even a few words a compressed block, not a stored one.
_RUN_UP = b"\n" * 48


def frequent_words(texts: Iterable[bytes], size: int) -> bytes:
    """A dictionary of the most frequent blank-separated words, the commonest last."""
    counts: Counter = Counter()
    for text in texts:
        counts.update(text.split(b" "))
    words, used = [], 0
    for word, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
        used += len(word) + 1
        if used > size:
            break
        words.append(word)
    return b" ".join(reversed(words))


class Compressors:
    """One zstandard compressor per dictionary."""

    def __init__(self, dictionaries: list[bytes], slice_bytes: int) -> None:
        self.slice_bytes = slice_bytes
        settings = zstd.ZstdCompressionParameters(**_SETTINGS)
        self.compress = []
        for content in dictionaries:
            primed = zstd.ZstdCompressionDict(content or b" " * 8,
                                              dict_type=zstd.DICT_TYPE_RAWCONTENT)
            primed.precompute_compress(compression_params=settings)
            self.compress.append(zstd.ZstdCompressor(
                dict_data=primed, compression_params=settings).compress)

    def sizes(self, text: bytes) -> list[int]:
        """Compressed bytes of the whole text under each dictionary."""
        totals = [0] * len(self.compress)
        for start in range(0, len(text), self.slice_bytes):
            piece = _RUN_UP + text[start:start + self.slice_bytes]
            for i, compress in enumerate(self.compress):
                totals[i] += len(compress(piece))
        return totals
