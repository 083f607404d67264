"""The usual picture of a group of images: the lower median of every pixel.

How often each value occurs can be added up, so a group's images never have to
meet in one task. Images are cut into tiles, each stretch of time counts the
values of its own tiles, and the counts are then added for each tile.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 4096  # pixels counted together: 256 counts each, 4 MB


def _value_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = None
    for batch in batches:
        pixels = batch.column("pixels").to_pylist()
        values = np.frombuffer(b"".join(pixels), np.uint8).reshape(len(pixels), -1)
        place = np.arange(values.shape[1]) * 256
        found = np.bincount((values + place).ravel(), minlength=256 * len(place))
        counts = found if counts is None else counts + found
        last = batch
    yield _row(last, "counts", zlib.compress(counts.astype("<u4").tobytes(), 1))


def _lower_median(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for part in batch.column("counts").to_pylist():
            total = total + np.frombuffer(zlib.decompress(part), "<u4").astype(np.int64)
        last = batch
    upto = np.cumsum(total.reshape(-1, 256), axis=1)
    median = (upto >= (upto[:, -1:] + 1) // 2).argmax(axis=1)
    yield _row(last, "pixels", median.astype(np.uint8).tobytes())


def _row(batch: pa.RecordBatch, name: str, value: bytes) -> pa.RecordBatch:
    """One row: the group's keys and ``value`` in place of the last column."""
    keys = batch.slice(0, 1)
    return pa.RecordBatch.from_arrays([*keys.columns[:-1], pa.array([value], pa.binary())], [*keys.schema.names[:-1], name])


def usual_images(images: DataFrame, group: Sequence[str], stretch: str, image: str = "blurred", tile: int = TILE) -> DataFrame:
    """``(*group, usual)``: the lower median of each pixel over all images of a group.

    The images of a group have one size. ``stretch`` is a column that divides a
    large group, such as a time bucket; it has no effect on the result.
    """
    last = F.floor((F.octet_length(image) - 1) / tile).cast("int")
    cut = lambda t: F.struct(t.alias("tile"), F.substring(F.col(image), t * tile + 1, F.lit(tile)).alias("pixels"))
    tiles = images.select(*group, stretch, F.inline(F.transform(F.sequence(F.lit(0), last), cut)))
    kind = lambda *names: ", ".join(f"`{c}` {tiles.schema[c].dataType.simpleString()}" for c in names)
    counts = tiles.groupBy(*group, stretch, "tile").applyInArrow(_value_counts, f"{kind(*group, stretch, 'tile')}, counts binary")
    medians = counts.select(*group, "tile", "counts").groupBy(*group, "tile").applyInArrow(
        _lower_median, f"{kind(*group, 'tile')}, pixels binary"
    )
    parts = F.sort_array(F.collect_list(F.struct("tile", "pixels")))
    whole = F.aggregate(parts, F.lit("").cast("binary"), lambda a, p: F.concat(a, p["pixels"]))
    return medians.groupBy(*group).agg(whole.alias("usual"))


def with_usual_image(images: DataFrame, group: Sequence[str], stretch: str, image: str = "blurred") -> DataFrame:
    """``images`` with the usual image of their group.

    The usual image is copied to each stretch of its group, so that a group with
    a large share of all images is joined by many tasks.
    """
    usual = usual_images(images, group, stretch, image)
    spread = images.select(*group, stretch).distinct().join(usual, list(group))
    return images.join(spread, [*group, stretch])
