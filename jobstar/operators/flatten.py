"""Flatten nested structs to ``parent_child`` columns; lists stay whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flat_columns(schema: StructType, sep: str = "_", prefix: str = "", path: str = "") -> list[Column]:
    out: list[Column] = []
    for field in schema.fields:
        name = f"{prefix}{sep}{field.name}" if prefix else field.name
        ref = f"{path}.`{field.name}`" if path else f"`{field.name}`"
        if isinstance(field.dataType, StructType):
            out.extend(flat_columns(field.dataType, sep, name, ref))
        else:
            out.append(F.col(ref).alias(name))
    return out


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """One ``select`` of every leaf under structs, named ``parent_child``. A null struct
    gives null leaves; arrays (of structs too) are kept as they are."""
    return df.select(*flat_columns(df.schema, sep))
