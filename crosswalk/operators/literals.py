"""Embed run parameters, such as interfaces or dates, in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def cross_join_parameters(
    df: DataFrame, parameters: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Cross join ``df`` with the parameter tuples, adding the columns defined by ``schema``.

    The tuples are embedded as a single literal, so the plan needs no join or shuffle.
    """
    records = [dict(zip(schema.names, values, strict=True)) for values in parameters]
    parameter_array = from_json(
        lit(json.dumps(records, default=str)), ArrayType(schema), {"mode": "FAILFAST"}
    )
    return df.select("*", inline(parameter_array))


def create_parameter_table(
    spark: SparkSession, parameters: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Return one row per parameter tuple. Unlike ``createDataFrame``, reading the result starts no Python worker."""
    return cross_join_parameters(
        spark.range(1, numPartitions=1).drop("id"), parameters, schema
    )
