"""Nested data: JSON documents to rows, parallel arrays to rows, structs to columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_json_object(col: Column | str) -> Column:
    """True when the text parses completely as one JSON object (NULL text is not)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.json_object_keys(c).isNotNull()


def explode_records(df: DataFrame, body: str, field: str, element: T.DataType, keep: list[str]) -> DataFrame:
    """One row per element of the array ``field`` of each JSON ``body``, with its 0-based
    ``position``; a missing or empty array gives no rows."""
    doc = T.StructType([T.StructField(field, T.ArrayType(element))])
    parsed = df.select(*keep, F.from_json(F.col(body), doc).getField(field).alias("_items"))
    return parsed.select(*keep, F.posexplode("_items").alias("position", "_item")).withColumn(
        "position", F.col("position").cast("int")
    )


def zip_arrays_to_rows(df: DataFrame, arrays: dict[str, Column], keep: list[str]) -> DataFrame:
    """Pair parallel arrays by position; the shorter arrays are padded with NULL."""
    names = list(arrays)
    zipped = F.arrays_zip(*[arrays[n].alias(n) for n in names])
    return df.select(*keep, F.posexplode(zipped).alias("position", "_z")).select(
        *keep, F.col("position").cast("int").alias("position"), *[F.col("_z")[n].alias(n) for n in names]
    )


def flatten_records(df: DataFrame, key: str) -> dict[str, DataFrame]:
    """Nested records as relational tables, at any depth.

    Fields of inner objects become columns ``outer__inner``. Every array becomes a table of
    its own, named as its column would be (below the table it came from), with one row per
    element: the parent's key columns, the element's 0-based position, and its fields, or
    ``value`` where elements are no objects. The records themselves are table ``main``.
    """
    tables: dict[str, DataFrame] = {}

    def add(name: str, rows: DataFrame, keys: list[str]) -> None:
        columns, arrays = [], []

        def visit(column: Column, path: str, dtype: T.DataType) -> None:
            if isinstance(dtype, T.StructType):
                for f in dtype.fields:
                    visit(column.getField(f.name), f"{path}__{f.name}", f.dataType)
            elif isinstance(dtype, T.ArrayType):
                arrays.append((column, path, dtype.elementType))
            else:
                columns.append(column.alias(path))

        for f in rows.schema.fields:
            if f.name not in keys:
                visit(F.col("`" + f.name.replace("`", "``") + "`"), f.name, f.dataType)
        tables[name or "main"] = rows.select(*keys, *columns)
        for column, path, element in arrays:
            position = f"_position{len(keys)}"
            child = rows.select(*keys, F.posexplode(column).alias(position, "value"))
            if isinstance(element, T.StructType):
                child = child.select(*keys, position, "value.*")
            add(f"{name}__{path}" if name else path, child, [*keys, position])

    add("", df, [key])
    return tables
