"""Split JSON files of any size and layout into pages: small documents that can be parsed in parallel.

Each page has the structure of its source file but only a subset of the records. A file is therefore well-formed if all
its pages are, and concatenating their arrays in order restores the original arrays. Files are read in *blocks* that end
with a closing brace. Cumulative quote and bracket counts identify the blocks that start at a record boundary and can
therefore start a page. The file's *envelope* (the `outline` column) is its text with every array emptied, and provides
the prefix and suffix around each page's records.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stallbook.operators.frames import bloom_filter_by_keys
from stallbook.runtime import materialize, shared_folder
from stallbook.sources import files

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_BYTES = 1 << 16

_RECORD_SEPARATOR_PATTERN = re.compile(rb"(?:[ \t\r\n]*,(?=[ \t\r\n]*\{))?")
# Records are nested two levels deep: in an array inside the top-level object.
_RECORD_DEPTH = 2


@contextmanager
def read_pages(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> Iterator[DataFrame]:
    """Read the JSON files in the given `<root>/dt=<date>` folders as pages with `dt`, `file`, `doc_id` and `body`.

    `doc_id` numbers the pages within each date, in file name order. A file with unbalanced quotes or brackets
    produces a single page with a null body.
    """
    reader = spark.read.schema("value string, dt date").options(
        basePath=root, pathGlobFilter="*.json"
    )
    fragments = reader.text(list(folders), lineSep="}").selectExpr(
        "dt",
        "_metadata.file_name AS file",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS split",
        "binary(concat(value, '}')) AS text",
    )
    stats_schema = "length bigint, comma bigint, quotes bigint, rises array<bigint>, dips array<bigint>"
    schema = (
        f"dt date, file string, size bigint, split bigint, text binary, {stats_schema}"
    )
    merged = fragments.mapInArrow(
        partial(_merge_into_blocks, block_bytes=PAGE_BYTES), schema
    )
    blocks = merged.withColumn("block", F.monotonically_increasing_id())
    with files.work_folder(spark, shared_folder(spark)) as folder:
        blocks.write.option("parquet.enable.dictionary", False).parquet(
            f"{folder}/blocks"
        )
        yield _blocks_to_pages(
            spark.read.schema(blocks.schema).parquet(f"{folder}/blocks")
        )


def _blocks_to_pages(blocks: DataFrame) -> DataFrame:
    texts = blocks.select("block", "text")
    positions = materialize(_place(blocks.drop("text")))
    # Trim to the file size: a brace was appended to the last fragment even if the file doesn't end with one.
    text = F.expr("substring(text, 1, int(least(length, size - offset)))")

    envelope_blocks = positions.filter(
        f"balanced AND depth + dips[quoted] < {_RECORD_DEPTH}"
    )
    envelope = F.udf(_extract_envelope, "string", useArrow=False)(
        text, "quoted", "depth"
    ).alias("outline")
    envelopes = (
        bloom_filter_by_keys(texts, envelope_blocks, "block")
        .join(envelope_blocks, "block")
        .select("block", envelope)
    )
    paged_blocks = materialize(
        _assign_page_boundaries(
            positions.filter("balanced").join(envelopes, "block", "left")
        )
    )

    part = F.concat(
        "opening", F.substr(text, F.col("skipped") + 1).cast("string"), "closing"
    ).alias("part")
    body = F.array_join(
        F.sort_array(F.collect_list(F.struct("offset", part)))["part"], ""
    )
    pages = (
        texts.join(paged_blocks, "block")
        .groupBy("doc_id", "dt", "file")
        .agg(body.alias("body"))
    )
    unbalanced = positions.filter("NOT balanced AND offset = 0").select("dt", "file")
    return pages.unionByName(unbalanced, allowMissingColumns=True)


def _place(blocks: DataFrame) -> DataFrame:
    """Add each block's starting `offset`, `depth` and `quoted` state, and whether its file is `balanced`."""
    positions = (
        blocks.withColumns(
            {
                "offset": _preceding_sum("length"),
                "quoted": (_preceding_sum("quotes") % 2).cast("int"),
            }
        )
        .withColumn("rise", F.expr("rises[quoted]"))
        .withColumn("depth", _preceding_sum("rise"))
    )
    length, quote_count, net_depth = (
        F.sum(name).over(_whole_file_window()) for name in ("length", "quotes", "rise")
    )
    extra_braces = length - F.col("size")
    # Only the first block and trailing whitespace may start outside the top-level object.
    has_single_root = F.count_if(F.col("depth") <= 0).over(_whole_file_window()) <= 2
    return positions.withColumn(
        "balanced",
        extra_braces.between(0, 1)
        & (quote_count % 2 == 0)
        & (net_depth + extra_braces == 0)
        & has_single_root,
    )


def _assign_page_boundaries(blocks: DataFrame) -> DataFrame:
    """Assign each block to a page, with its leading bytes to drop (`skipped`) and its `opening` and `closing` text."""
    envelope_length = F.zeroifnull(F.length("outline"))
    # Every page repeats the envelope, so use fewer, larger pages when the envelope is long.
    stride = F.floor(F.sum(envelope_length).over(_whole_file_window()) / PAGE_BYTES) + 1
    is_record_boundary = F.expr(f"quoted = 0 AND depth = {_RECORD_DEPTH} AND comma > 0")
    flagged = blocks.withColumns(
        {
            "opens": is_record_boundary
            & (F.row_number().over(_file_window()) % stride == 0),
            "first": _preceding_sum(envelope_length).cast("int"),
            "share": envelope_length,
            "outline": F.array_join(
                F.collect_list("outline").over(_whole_file_window()), ""
            ),
        }
    )
    page_id = F.count_if(F.expr("opens OR offset = 0")).over(
        Window.partitionBy("dt").orderBy("file", "offset")
    )
    return flagged.withColumns(
        {"closes": F.lead("opens").over(_file_window()), "doc_id": page_id}
    ).selectExpr(
        *("block", "doc_id", "dt", "file", "size", "offset", "length"),
        "int(if(opens, comma, 0)) AS skipped",
        "if(opens, left(outline, first), '') AS opening",
        "if(closes, substring(outline, first + share + 1), '') AS closing",
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("dt", "file").orderBy("split", "block")


def _whole_file_window() -> WindowSpec:
    return _file_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _preceding_sum(column: Column | str) -> Column:
    return F.zeroifnull(
        F.sum(column).over(_file_window().rowsBetween(Window.unboundedPreceding, -1))
    )


def _merge_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate adjacent fragments of the same file split into blocks, and append their `_nesting_stats`."""
    for batch in filter(len, batches):
        fragments = batch["text"]
        is_boundary = (
            np.diff(np.cumsum(pc.binary_length(fragments).to_numpy()) // block_bytes)
            > 0
        )
        for name in ("dt", "file", "split"):
            is_boundary |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
                zero_copy_only=False
            )
        offsets = pa.array(np.flatnonzero(np.r_[True, is_boundary, True]), pa.int32())
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, fragments), pa.scalar(b"", fragments.type)
        )
        blocks = (
            batch.drop_columns("text").take(offsets[:-1]).append_column("text", texts)
        )
        stats = pa.RecordBatch.from_pylist(
            [_nesting_stats(text) for text in texts.to_pylist()]
        )
        yield pa.record_batch(
            blocks.columns + stats.columns, blocks.column_names + stats.column_names
        )


def _nesting_stats(text: bytes) -> dict:
    """Compute a block's length, leading separator length, quote count and nesting statistics.

    `rises` is the net depth change and `dips` the minimum relative depth. Each has two entries: one for a block
    that starts outside a string, and one for a block that starts inside a string.
    """
    quote_count, _, depth_deltas = _scan_brackets(text)
    return {
        "length": len(text),
        "comma": _RECORD_SEPARATOR_PATTERN.match(text).end(),
        "quotes": quote_count,
        "rises": depth_deltas.sum(axis=1).tolist(),
        "dips": depth_deltas.cumsum(axis=1).min(axis=1, initial=0).tolist(),
    }


def _extract_envelope(text: bytes, quoted: int, depth: int) -> str:
    """Return the block's text outside the file's record arrays, including the arrays' own brackets."""
    _, positions, depth_deltas = _scan_brackets(text)
    byte_deltas = np.zeros(len(text), np.int32)
    byte_deltas[positions] = depth_deltas[quoted]
    in_envelope = depth + byte_deltas.cumsum() - (byte_deltas > 0) < _RECORD_DEPTH
    return np.frombuffer(text, np.uint8)[in_envelope].tobytes().decode(errors="replace")


def _scan_brackets(text: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the unescaped quote count, the bracket positions and the depth change at each bracket.

    The depth changes have two rows: for text that starts outside a string, and for text that starts inside one.
    """
    codes = np.frombuffer(
        re.sub(rb'\\[\\"]', b"__", text) if b"\\" in text else text, np.uint8
    )
    quote_positions = np.flatnonzero(codes == ord('"'))
    is_opening = (codes == ord("{")) | (codes == ord("["))
    positions = np.flatnonzero(is_opening | (codes == ord("}")) | (codes == ord("]")))
    parity = np.searchsorted(quote_positions, positions) % 2
    return (
        len(quote_positions),
        positions,
        np.where(is_opening[positions], 1, -1) * np.array([parity == 0, parity == 1]),
    )
