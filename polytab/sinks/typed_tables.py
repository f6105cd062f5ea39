"""Typed Parquet tables of many datasets, written in one pass.

Each dataset has columns of its own, so one DataFrame can't hold them all. Rows come as arrays of typed cells instead,
brought together by dataset, and each task writes the tables of its datasets one after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polytab.functions.packed import TYPE_MAP, typed_element

#: Field types that tables keep apart; any other is a string.
KINDS = {"integer": pa.int64(), "number": pa.decimal128(38, 9), "boolean": pa.bool_(), "date": pa.date32(),
         "array": pa.list_(pa.string()), "string": pa.string()}


def kind_of(field_type: Column) -> Column:
    """The one of :data:`KINDS` that a declared type is stored as."""
    t = F.lower(F.coalesce(field_type, F.lit("string")))
    return F.when(t == "year", "integer").when(t.isin(*TYPE_MAP), t).otherwise("string")


def typed_cell(value: Column, raw: Column, kind: Column) -> Column:
    """A struct with a member for each kind; only that of the cell's own kind is filled."""
    return F.struct(*[F.when(kind == k, typed_element(value, raw, k)).alias(k) for k in KINDS])


def write_tables(rows: DataFrame, path: str) -> DataFrame:
    """``dataset_id, n_rows`` of the parts written below ``path`` when the result is computed, which is to be done once.

    ``rows`` holds ``dataset_id, folder, columns, kinds, cells``. Rows without cells only make sure that there is a table.
    Large datasets are written in several parts.
    """
    together = rows.hint("rebalance", F.col("dataset_id")).sortWithinPartitions("dataset_id")
    return together.mapInArrow(_part_writer(path), "dataset_id long, n_rows long")


def _part_writer(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(path)
        task = TaskContext.get()
        written, current, out, names = [], None, None, ("", "")

        def finish() -> None:
            if out is not None:
                out.close()
                store.move(*names)  # readers pass over names with an underscore, so they see whole files only

        for batch in batches:
            ids = batch.column("dataset_id").to_numpy()
            starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                part = batch.slice(start, end - start)
                columns, kinds = part.column("columns")[0].as_py(), part.column("kinds")[0].as_py()
                schema = pa.schema([(c, KINDS[k]) for c, k in zip(columns, kinds)])
                if ids[start] != current:
                    finish()
                    current = ids[start]
                    folder = f"{base}/{part.column('folder')[0]}"
                    store.create_dir(folder)
                    name = f"part-{task.partitionId():05d}.parquet"
                    names = f"{folder}/_{task.taskAttemptId()}-{name}", f"{folder}/{name}"
                    out = pq.ParquetWriter(names[0], schema, filesystem=store)
                    written.append([current, 0])
                cells = part.column("cells").drop_null()
                if len(cells):
                    out.write_table(pa.table([pc.struct_field(pc.list_element(cells, i), k).cast(KINDS[k])
                                              for i, k in enumerate(kinds)], schema=schema))
                    written[-1][1] += len(cells)
        finish()
        yield pa.RecordBatch.from_arrays([pa.array([w[i] for w in written], pa.int64()) for i in (0, 1)], ["dataset_id", "n_rows"])

    return write
