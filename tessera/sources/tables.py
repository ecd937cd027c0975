"""Declared schemas and readers for the raw tables.

Every job reads its inputs through ``read_table`` so that the column names and types are
fixed no matter how the files were written: column names are trimmed (source exports
spell some names with a trailing space), then each declared column is cast to its
declared type.  Unknown extra columns pass through after the declared ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, DT, TS, L = T.StringType(), T.DoubleType(), T.DateType(), T.TimestampNTZType(), T.LongType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "deaths": _schema(
        ("iso_code", S), ("continent", S), ("location", S), ("date", DT), ("population", D),
        ("total_cases", D), ("new_cases", D), ("total_deaths", S), ("new_deaths", S),
    ),
    "vaccinations": _schema(
        ("iso_code", S), ("continent", S), ("location", S), ("date", DT),
        ("new_vaccinations", S), ("total_vaccinations", S), ("people_vaccinated", L),
    ),
    "housing": _schema(
        ("unique_id", L), ("parcel_id", S), ("land_use", S), ("property_address", S),
        ("sale_date", TS), ("sale_price", D), ("legal_reference", S), ("sold_as_vacant", S),
        ("owner_name", S), ("owner_address", S), ("acreage", D), ("tax_district", S),
    ),
    "searches": _schema(
        ("search_id", L), ("keyword", S), ("location_text", S), ("count_text", S), ("searched_at", TS),
    ),
    "result_pages": _schema(
        ("page_id", L), ("search_id", L), ("url", S), ("html", S), ("fetched_at", TS),
    ),
    "detail_pages": _schema(
        ("job_id", S), ("page_id", L), ("html", S), ("fetched_at", TS),
    ),
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
    "documents": _schema(
        ("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Trim column names and cast every declared column to its declared type."""
    trimmed = df.toDF(*[c.strip() for c in df.columns])
    present = set(trimmed.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            cols.append(c if trimmed.schema[f.name].dataType == f.dataType else c.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    extra = [F.col(c) for c in trimmed.columns if c not in schema.fieldNames()]
    return trimmed.select(*cols, *extra)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table by name from ``data_dir`` with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, SCHEMAS[name]) if name in SCHEMAS else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
