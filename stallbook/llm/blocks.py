"""Store a corpus as dictionary-encoded blocks of whole documents, for jobs that scan every word several times.

With one row per word, Spark's per-row overhead would exceed the actual computation. A block stores a few megabytes
of text in one row, is smaller than its source Parquet, and is processed with NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallbook.llm.staging import stage
from stallbook.llm.words import TokenizedTexts, iter_text_batches

BLOCK_BYTES = 4 << 20


class Block:
    """Executor-side view of a single encoded block."""

    def __init__(self, row: pa.RecordBatch):
        self._row = row

    def __getitem__(self, column: str) -> pa.Array | None:
        """Return the values of an array column, such as each document's `doc_id`."""
        return self._row[column][0].values

    @property
    def number(self) -> int:
        return self._row["block"][0].as_py()

    @cached_property
    def words(self) -> TokenizedTexts:
        vocabulary, codes, lengths = (
            self._row[name][0].as_py() for name in ("vocabulary", "codes", "lengths")
        )
        decoded_vocabulary = (
            pc.split_pattern(pa.array([zstandard.decompress(vocabulary)]), b" ")
            .flatten()
            .view(pa.string())
        )
        return TokenizedTexts(
            decoded_vocabulary,
            unpack_matrix(codes)[0],
            unpack_matrix(lengths)[0].astype(np.int64),
        )


@dataclass(frozen=True)
class WordBlocks:
    """A corpus encoded as `count` blocks. `rows` has one row per block, keyed by the `block` column."""

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES, lower: bool = False
    ) -> WordBlocks:
        """Encode and checkpoint the `text` column, treating null as empty. Other columns become per-block arrays."""
        passthrough_fields = [field for field in docs.schema if field.name != "text"]
        passthrough_names = [field.name for field in passthrough_fields]

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_batches(batches, block_bytes):
                words = TokenizedTexts.of(
                    pc.ascii_lower(batch["text"]) if lower else batch["text"]
                )
                vocabulary_bytes = b" ".join(
                    words.vocabulary.cast(pa.large_binary()).to_numpy(
                        zero_copy_only=False
                    )
                )
                encoded_columns = {
                    "vocabulary": [zstandard.compress(vocabulary_bytes, 1)],
                    "codes": [pack_matrix(words.codes[None])],
                    "lengths": [pack_matrix(words.lengths[None])],
                }
                passthrough_columns = {
                    name: pa.ListArray.from_arrays([0, len(batch)], batch[name])
                    for name in passthrough_names
                }
                yield pa.record_batch(encoded_columns | passthrough_columns)

        passthrough_ddl = "".join(
            f", {field.name} array<{field.dataType.simpleString()}>"
            for field in passthrough_fields
        )
        encoded_df = docs.withColumn("text", F.coalesce("text", F.lit(""))).mapInArrow(
            encode, f"vocabulary binary, codes binary, lengths binary{passthrough_ddl}"
        )
        blocks_df = stage(
            encoded_df.withColumn("block", F.monotonically_increasing_id())
        )
        return cls(blocks_df, blocks_df.count())

    def join(self, per_block_df: DataFrame) -> WordBlocks:
        """Left join `per_block_df` on `block`. The added columns are null for unmatched blocks."""
        return WordBlocks(
            self.rows.join(per_block_df.hint("merge"), "block", "left"), self.count
        )

    def map(
        self, function: Callable[[Block], Mapping[str, Any]], schema: str
    ) -> DataFrame:
        """Build a DataFrame by applying `function` to each block. It must return a mapping of column names to values."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(len(batch)):
                    yield pa.RecordBatch.from_pydict(
                        function(Block(batch.slice(index, 1))), arrow_schema
                    )

        return self.rows.mapInArrow(map_batches, schema)


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Compress a short, wide matrix of non-negative integers, grouping bytes by significance (byte shuffle)."""
    downcast = np.ascontiguousarray(matrix, np.min_scalar_type(matrix.max(initial=0)))
    byte_planes = (
        downcast.view(np.uint8)
        .reshape(*downcast.shape, downcast.itemsize)
        .transpose(0, 2, 1)
    )
    return bytes([len(downcast), downcast.itemsize]) + zstandard.compress(
        np.ascontiguousarray(byte_planes).tobytes(), 1
    )


def unpack_matrix(packed: bytes) -> np.ndarray:
    """Decompress `pack_matrix` output into a matrix with the smallest unsigned dtype that fits its values."""
    n_rows, itemsize = packed[:2]
    flat_bytes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8)
    byte_planes = flat_bytes.reshape(
        n_rows, itemsize, len(flat_bytes) // (n_rows * itemsize)
    )
    return np.stack(list(byte_planes.transpose(1, 0, 2)), axis=2).view(f"u{itemsize}")[
        :, :, 0
    ]
