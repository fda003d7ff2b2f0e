"""Sort rows out before a shuffle, by a bitmap of keys that may be too many to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.operators.frames import aggregate
from keelstar.runtime import materialize

_MAX_WORDS = 1 << 20


class KeyFilter:
    """A single-hash Bloom filter over a DataFrame's keys, stored in at most ``_MAX_WORDS`` 64-bit words.

    There are no false negatives, but the false positive rate is about 1.5% per million keys in the filter,
    so an exact match must follow. Key columns must have the same types on both sides.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        bit_index = f"pmod(xxhash64({', '.join(key)}), {64 * _MAX_WORDS})"
        word = f"{bit_index} div 64"
        mask = f"shiftleft(1L, int({bit_index} % 64))"
        bitmap_df = aggregate(
            rows.selectExpr(f"{word} AS _word", f"{mask} AS _mask"),
            ["_word"],
            _mask="bit_or(_mask)",
        )
        self._words = F.broadcast(materialize(bitmap_df, "key-filter"))
        self._is_set = F.expr(f"_word = {word} AND (_mask & {mask}) != 0")

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return rows.join(self._words, self._is_set, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return rows.join(self._words, self._is_set, "left_anti")
