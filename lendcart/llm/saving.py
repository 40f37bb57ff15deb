"""Save a fitted model, so that a later session can score with it without fitting again.

A model is a folder of Parquet tables, on any file system that Spark can reach. One table holds its
arrays, and each DataFrame in it has a table of its own. Nothing is pickled, so loading a model runs
no code from its files.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import is_dataclass
from typing import Any, TypeVar, get_type_hints

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from lendcart.plans.bounded import collect_bounded, create_local_df

ARRAYS_SCHEMA = "name string, shape array<long>, content binary"

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: Any, folder: str) -> None:
    """Write the result of any ``fit_`` function. A model that is there already is never replaced.

    The arrays are written last, so a save that was stopped cannot be loaded.
    """
    arrays = []
    for name, value in _flatten_fields(model, type(model).__name__):
        if isinstance(value, DataFrame):
            value.write.parquet(f"{folder}/{name}")
        else:
            arrays.append((name, *_serialize_value(value)))
    create_local_df(spark, arrays, ARRAYS_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/{type(model).__name__}"
    )


def load_model(spark: SparkSession, model_class: type[Model], folder: str) -> Model:
    """Read the model of this class that :func:`save_model` wrote to the folder."""
    table = spark.read.parquet(f"{folder}/{model_class.__name__}")
    arrays = {row.name: row for row in collect_bounded(table, "arrays")}

    def build(name: str, kind: type) -> Any:
        if is_dataclass(kind):
            fields = get_type_hints(kind).items()
            return kind(
                **{field: build(f"{name}.{field}", hint) for field, hint in fields}
            )
        if kind is DataFrame:
            return spark.read.parquet(f"{folder}/{name}")
        return _deserialize_value(arrays[name], kind)

    return build(model_class.__name__, model_class)


def _flatten_fields(value: Any, name: str) -> Iterator[tuple[str, Any]]:
    """The fields of nested dataclasses, by their dotted names."""
    if is_dataclass(value):
        for field, part in vars(value).items():
            yield from _flatten_fields(part, f"{name}.{field}")
    else:
        yield name, value


def _serialize_value(value: Any) -> tuple[tuple[int, ...], bytes]:
    """The shape of an array, a tuple or a number, and its elements as an Arrow stream."""
    if isinstance(value, pa.Array):
        shape = (len(value),)
        batch = pa.record_batch({"element": value})
    else:
        shape = np.shape(value)
        batch = pa.record_batch({"element": np.ravel(value)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write(batch)
    return shape, sink.getvalue().to_pybytes()


def _deserialize_value(row: Row, kind: type) -> Any:
    elements = pa.ipc.open_stream(row.content).read_next_batch()["element"]
    if kind is pa.Array:
        return elements
    values = elements.to_numpy().reshape(row.shape)
    return values if kind is np.ndarray else kind(values.tolist())
