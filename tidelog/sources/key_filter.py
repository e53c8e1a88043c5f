"""A blocked Bloom filter of keys, stored as a table so it can scale beyond a single machine.

Each key hashes to a block of eight 64-bit words and sets one bit per word (Putze, Sanders and
Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). The filter is built by
grouping on the block ID and probed with a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, greatest, lit

from tidelog.folders import Folder
from tidelog.functions.rows import quoted
from tidelog.operators.joins import BROADCAST_BYTES
from tidelog.sources.state import JsonStateStore

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]

# A block and its ID take 72 bytes, or 1.8 bytes per key. The false positive rate is about 0.3%.
_KEYS_PER_BLOCK = 40
# Up to 0.6 MB of extra blocks makes the false positive rate negligible for small tables.
_SPARE_BLOCKS = 8192


@dataclass(frozen=True)
class KeyBloomFilter:
    """A persisted Bloom filter that identifies keys definitely absent from a table."""

    folder: Folder
    key: Sequence[str]
    blocks: int

    @classmethod
    def build(cls, df: DataFrame, key: Sequence[str], folder: Folder) -> KeyBloomFilter:
        bloom = cls(folder, list(key), df.count() // _KEYS_PER_BLOCK + _SPARE_BLOCKS)
        word_aggs = (
            bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(_WORD_COLUMNS)
        )
        bloom._located(df).groupBy("_block").agg(*word_aggs).write.parquet(
            (folder / "blocks").path
        )
        JsonStateStore(folder / "shape").append(key=bloom.key, blocks=bloom.blocks)
        return bloom

    @classmethod
    def load(cls, folder: Folder) -> KeyBloomFilter:
        metadata = JsonStateStore(folder / "shape").last()
        if metadata is None:
            raise FileNotFoundError(f"{folder.path} holds no complete key filter")
        return cls(folder, metadata["key"], metadata["blocks"])

    def size_bytes(self) -> int:
        return self.folder.size_bytes()

    def summarize_absent(
        self, df: DataFrame, *aggregates: Column, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Compute per-key aggregates for keys that are definitely not in the filter.

        A small filter is broadcast, which drops nearly all rows before the shuffle. A large one
        is joined after the aggregation, once each hot key has been reduced to a single row.
        """
        schema = ", ".join(f"{name} bigint" for name in ("_block", *_WORD_COLUMNS))
        blocks_df = self.folder.spark.read.schema(schema).parquet(
            (self.folder / "blocks").path
        )
        if self.size_bytes() <= broadcast_bytes:
            return (
                self._absent(df, broadcast(blocks_df))
                .groupBy(*self.key)
                .agg(*aggregates)
            )
        return self._absent(df.groupBy(*self.key).agg(*aggregates), blocks_df)

    def _absent(self, df: DataFrame, blocks_df: DataFrame) -> DataFrame:
        bit_unset = [
            col(word).bitwiseAND(_bit_mask(i)) == 0
            for i, word in enumerate(_WORD_COLUMNS)
        ]
        joined_df = self._located(df).join(blocks_df, "_block", "left")
        return joined_df.where(coalesce(greatest(*bit_unset), lit(True))).select(
            *df.columns
        )

    def _located(self, df: DataFrame) -> DataFrame:
        key_sql = ", ".join(map(quoted, self.key))
        return df.selectExpr(
            "*",
            f"pmod(xxhash64({key_sql}), {self.blocks}) AS _block",
            f"xxhash64(1, {key_sql}) AS _bits",
        )


def _bit_mask(word_index: int) -> Column:
    """Return the key's bit mask for a word, derived from that word's six bits of a second hash."""
    return expr(f"shiftleft(1L, CAST(shiftright(_bits, {6 * word_index}) & 63 AS int))")
