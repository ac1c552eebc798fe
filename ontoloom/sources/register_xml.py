"""The nested register export as XML files.

Spark's built-in XML source reads one row per record element, splitting the
files across tasks; nested lists become arrays of structs. `child_table`
turns one such array into its own table, keeping the parent keys and the
0-based position of each element, so a record tree becomes one table per
class (products, ingredients, indications, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_register_xml(spark: SparkSession, path: str, row_tag: str, schema: T.StructType | None = None) -> DataFrame:
    """Records of the XML files below `path`, one row per `row_tag` element.

    Values are read as text unless a schema says otherwise, so codes with
    leading zeros and numbers with comma decimals arrive unchanged.
    """
    reader = spark.read.format("xml").option("rowTag", row_tag).option("inferSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def child_table(parent: DataFrame, keys: list[str], array_col: str, pos_name: str | None = None) -> DataFrame:
    """One row per element of an array column, with the parent keys and the element's position.

    Struct elements are spread into columns; scalar elements become a column
    named after the array. Parents with an empty or missing list give no rows.
    """
    pos_name = pos_name or f"{array_col.split('.')[-1]}_pos"
    exploded = parent.select(*keys, F.posexplode(F.col(array_col)).alias(pos_name, "_elem"))
    elem_type = exploded.schema["_elem"].dataType
    if isinstance(elem_type, T.StructType):
        return exploded.select(*keys, F.col(pos_name).cast("int").alias(pos_name), "_elem.*")
    return exploded.select(*keys, F.col(pos_name).cast("int").alias(pos_name),
                           F.col("_elem").alias(array_col.split(".")[-1]))


def scalar_columns(df: DataFrame) -> list[str]:
    """Columns that are not arrays or structs: the record's own table."""
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]
