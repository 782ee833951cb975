"""Score how closely a text window matches a corpus by its Zstandard dictionary-compressed size."""

from __future__ import annotations

import statistics
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import zstandard

_COMPRESSION_LEVEL = 9
# A level's default search varies with dictionary size. These find the longest match at any size.
_MATCH_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_BTLAZY2,
    "search_log": 6,
    "min_match": 4,
}
# The trainer needs several samples of a window to retain it, plus space for its entropy tables.
_SAMPLES_PER_WINDOW = 8
_TABLE_BYTES = 1_024
_MAX_SEGMENT = 2**15


@dataclass(frozen=True)
class CompressionDictionary:
    """A trained dictionary and the median compressed size (``usual``) of its training windows."""

    content: bytes
    usual: int

    @classmethod
    def train(cls, windows: Sequence[bytes]) -> CompressionDictionary:
        """Train a dictionary on ``windows``.

        Empty input gives an empty dictionary with a ``usual`` of 0, which every window exceeds.
        """
        if not windows:
            return cls(b"", 0)
        # Sort by checksum: alphabetical order would degrade the match tree to a list too deep to
        # search. The trainer truncates the end of the content, so append an empty window.
        samples = [
            _add_delimiters(window)
            for window in (*sorted(windows, key=zlib.crc32), b"")
        ]
        total_bytes = sum(map(len, samples))
        content = zstandard.train_dictionary(
            2 * total_bytes + _TABLE_BYTES,
            samples * _SAMPLES_PER_WINDOW,
            k=min(2 * total_bytes, _MAX_SEGMENT),
            d=8,
            level=_COMPRESSION_LEVEL,
            split_point=1.0,
        ).as_bytes()
        return cls(
            content, statistics.median_high(map(cls(content, 0).measurer(), windows))
        )

    def measurer(self) -> Callable[[bytes], int]:
        """Return a function giving a window's compressed size. It cannot be pickled or shared."""
        # The level's default match tree would cover only the end of a large dictionary.
        size_bits = max(len(self.content).bit_length(), zstandard.WINDOWLOG_MIN)
        search_params = {
            **_MATCH_SEARCH_PARAMS,
            "window_log": size_bits + 1,
            "chain_log": size_bits + 1,
        }
        params = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            source_size=64,
            dict_size=len(self.content),
            write_dict_id=False,
            **search_params,
        )
        dictionary = None
        if self.content:
            dictionary = zstandard.ZstdCompressionDict(self.content)
            dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        return lambda window: len(compressor.compress(_add_delimiters(window)))


def _add_delimiters(window: bytes) -> bytes:
    """Delimit a window so that it compresses to one match if known, and at least two otherwise.

    The end delimiter also acts as padding: Zstandard does not search a block's last eight bytes.
    """
    return b"<|start|> " + window + b" <|end|>"
