"""Helpers for jobs whose tasks run Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

T = TypeVar("T")
_kept: dict[str, object] = {}


def kept(name: str, make: Callable[[], T]) -> T:
    """The object made under ``name``, made anew only if this worker's last one had another name."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]  # type: ignore[return-value]


def texts_by_key(df: DataFrame, key: str, text: str) -> DataFrame:
    """The columns ``key`` and ``text``; a text that is a field of the key isn't sent to Python a second time."""
    columns = [F.col(key).alias("key"), F.col(text).alias("text")]
    return df.select(columns[:1] if text.startswith(f"{key}.") else columns)


def texts_of(batch: pa.RecordBatch, text: str) -> pa.Array:
    """The texts of a batch of :func:`texts_by_key`."""
    return batch["text"] if batch.num_columns > 1 else pc.struct_field(batch["key"], text.split(".", 1)[1])


def keyed(rows: DataFrame, columns: str) -> StructType:
    """The schema of results: the column ``key`` as it is in ``rows``, and ``columns`` in DDL."""
    return StructType([StructField("key", rows.schema["key"].dataType), *StructType.fromDDL(columns).fields])
