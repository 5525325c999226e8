"""Running a function over whole texts in Arrow batches, and splitting texts into hashed words."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from bankwatch.session import scratch_path, shared_dir

# Texts are taken out of Arrow in slices of this many rows, so that a task holds few at once.
SLICE_ROWS = 256

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def per_text(docs: DataFrame, make: Callable[[], Callable], columns: str,
             id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = (),
             together: bool = False) -> DataFrame:
    """One row per document: its id, the columns of ``keep``, then what the function gives for its text.

    ``make`` runs once per task and returns the function, so tables it needs are built there. A NULL
    text counts as empty. Other columns of ``docs`` are ignored. With ``together``, the function takes a
    list of texts and gives one tuple for each.
    """
    kept = docs.select(id_column, *keep, F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("_text"))
    added = _parse_datatype_string(columns)
    schema = StructType([StructField(f.name, f.dataType, True) for f in kept.schema.fields[:-1]] + added.fields)
    out = to_arrow_schema(schema)
    width = len(kept.columns) - 1

    def run(batches):
        compute = make()
        for part in slices(batches):
            if part.num_rows:
                texts = part.column(width).to_pylist()
                rows = compute(texts) if together else map(compute, texts)
                made = [pa.array(c, type=out.field(width + i).type) for i, c in enumerate(zip(*rows))]
                kept_arrays = [part.column(i).cast(out.field(i).type) for i in range(width)]
                yield pa.RecordBatch.from_arrays([*kept_arrays, *made], schema=out)

    return kept.mapInArrow(run, schema)


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest text so far needed."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = 1 << (n + 1).bit_length()
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal and different ones different."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; words are what ASCII white space separates, A-Z lower-cased if asked."""
    data = text.encode("utf-8", "surrogatepass")
    return hashed_spans(data.lower() if lower else data, _SPACE)[0]


def hashed_spans(text: bytes, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash, the start and the end of each run of bytes for which the table ``gaps`` is false."""
    data = np.frombuffer(text, dtype=np.uint8)
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = gaps[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring words."""
    n = len(words) - size + 1
    total = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(size if n > 0 else 0):
        total = total * np.uint64(_BASE) + words[i : i + n]
    return mix(total + np.uint64(size))


def hash_range(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Which of equally wide ranges each 64-bit hash lies in."""
    return ((hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def lists_by_place(places: int, place: np.ndarray, columns: dict[str, np.ndarray]) -> tuple[dict[str, pa.ListArray], np.ndarray]:
    """Each column as one list for each place, rows in their order, and each row's number in its list.

    Columns hold integers or, as objects, bytes.
    """
    order = np.argsort(place, kind="stable")
    starts = np.searchsorted(place[order], np.arange(places + 1))
    number = np.empty(len(place), dtype=np.int64)
    number[order] = np.arange(len(place)) - starts[place[order]]
    kinds = {name: pa.binary() if values.dtype == object else pa.int64() for name, values in columns.items()}
    return {name: pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values[order], kinds[name]))
            for name, values in columns.items()}, number


def spelled_out(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of each span, as objects."""
    spans = np.empty(len(starts), dtype=object)
    spans[:] = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    return spans


def parts_by_length(docs: DataFrame, chars: int, text_column: str = "text") -> int:
    """Into how many parts of about ``chars`` characters the texts divide, at least one."""
    total = docs.agg(F.sum(F.length(F.col(text_column).cast("string")))).first()[0]
    return max(1, -(-(total or 0) // chars))


def saved(df: DataFrame) -> DataFrame:
    """Write a table to the folder all executors share and read it back, which cuts its lineage."""
    spark = df.sparkSession
    if not shared_dir(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bankwatch-work-"))
    path = scratch_path(spark, "llm", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
