"""Typed views: one dataset of the unified table given back as a typed DataFrame."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polytab.functions.packed import raw_array, row_array, spark_type, typed_element
from polytab.operators.catalog import view_name, with_catalog_columns
from polytab.operators.columns import column_names

CONCURRENT_VIEWS = 8


@dataclass
class DatasetSchema:
    dataset_id: int
    urn: str
    names: list[str]
    types: list[str | None]
    columns: list[str]
    pk: list[str] | None
    view: str


def dataset_schemas(datasets: DataFrame) -> list[DatasetSchema]:
    """Fetch the field lists of catalog entries to the driver (metadata only), by id; entries without one are left out."""
    cat = with_catalog_columns(datasets).where(F.col("field_names").isNotNull())
    rows = cat.select("dataset_id", "urn", F.col("field_names").alias("names"),
                      F.transform("fields", lambda f: f["type"]).alias("types"),
                      column_names(F.col("field_names")).alias("columns"), "pk",
                      view_name(F.col("namespace"), F.col("name")).alias("view")).orderBy("dataset_id").collect()
    return [DatasetSchema(**r.asDict()) for r in rows]


def dataset_schema(spark: SparkSession, datasets: DataFrame, dataset_id: int) -> DatasetSchema | None:
    """The field list of one catalog entry."""
    return next(iter(dataset_schemas(datasets.where(F.col("dataset_id") == dataset_id))), None)


def parsed_rows(records: DataFrame, with_raw: bool = True) -> DataFrame:
    """Add ``row`` (array<variant>) and ``raw`` (array<string>); drop non-array records.

    The text is parsed once per record: the parsed row goes through a
    one-element array that is exploded, so no filter on the parse result
    is pushed below it (which would parse the text a second time).
    """
    parts = [row_array(F.col("j")).alias("row")]
    if with_raw:
        parts.append(raw_array(F.col("j")).alias("raw"))
    kept = F.filter(F.array(F.struct(*parts)), lambda p: p["row"].isNotNull())
    cols = [c for c in records.columns]
    out = records.select(*cols, F.explode(kept).alias("_p"))
    return out.select(*cols, "_p.*")


@lru_cache(1 << 14)
def _typed_field(place: int, field_type: str | None, application: str) -> Column:
    """Position ``place`` of ``row``, cast to its type. Datasets share these expressions, which take long to build."""
    return typed_element(F.get("row", place), F.get("raw", place), field_type).cast(spark_type(field_type))


def typed_columns(types: list[str | None], columns: list[str]) -> list[Column]:
    """Typed columns of parsed rows, by position."""
    application = SparkSession.active().sparkContext.applicationId
    return [_typed_field(i, t, application).alias(c) for i, (t, c) in enumerate(zip(types, columns))]


def typed_view(spark: SparkSession, records: DataFrame, datasets: DataFrame, dataset_id: int,
               keep: tuple[str, ...] = ("record_id",), register: bool = True) -> DataFrame:
    """Typed DataFrame of one dataset: position ``i`` as column ``i``, cast to its type.

    Records whose ``j`` is not a JSON array are skipped. The filter on
    ``dataset_id`` reaches the Parquet scan (or prunes the partition of a
    unified table partitioned by dataset). Registered as temp view
    ``vw_<ns>__<uname>`` when ``register`` is true.
    """
    schema = dataset_schema(spark, datasets, dataset_id)
    if schema is None:
        raise ValueError(f"dataset {dataset_id} has no cached schema in the catalog")
    out = _typed(records, schema, keep)
    if register:
        out.createOrReplaceTempView(schema.view)
    return out


def _typed(records: DataFrame, schema: DatasetSchema, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    rows = parsed_rows(records)  # the filter on the dataset still reaches the scan
    return rows.where(F.col("dataset_id") == schema.dataset_id).select(*[F.col(k) for k in keep], *typed_columns(schema.types, schema.columns))


def register_typed_views(records: DataFrame, datasets: DataFrame) -> list[str]:
    """A typed temp view of each of ``datasets``; of those that share a name, the smallest id has it.

    Views pick their columns from one DataFrame that types each position in every way in use. So no view has
    expressions of its own to analyze, and Spark computes only those that a query reads. Each view is one SQL query,
    analyzed in one go. The typed positions are fields of one column, since each view keeps a list of the columns below it.
    """
    schemas = dataset_schemas(datasets)
    fields = {field: f"_{n}" for n, field in enumerate(dict.fromkeys(f for s in schemas for f in enumerate(s.types)))}
    places, types = zip(*fields) if fields else ((), ())
    application = SparkSession.active().sparkContext.applicationId
    typed = parsed_rows(records).select("dataset_id", "record_id", F.struct(*[
        _typed_field(i, t, application).alias(c) for i, t, c in zip(places, types, fields.values())]).alias("typed"))
    spark, shared = records.sparkSession, f"typed_{uuid.uuid4().hex}"

    def register(schema: DatasetSchema) -> None:
        columns = [f"typed.{fields[field]} AS `{name.replace('`', '``')}`" for field, name in zip(enumerate(schema.types), schema.columns)]
        spark.sql(f"SELECT {', '.join(['record_id', *columns])} FROM {shared} WHERE dataset_id = {schema.dataset_id}"
                  ).createOrReplaceTempView(schema.view)

    typed.createTempView(shared)
    try:
        with ThreadPoolExecutor(CONCURRENT_VIEWS) as pool:
            list(pool.map(register, {s.view.lower(): s for s in reversed(schemas)}.values()))
    finally:
        spark.catalog.dropTempView(shared)
    return [s.view for s in schemas]
