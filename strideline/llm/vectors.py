"""Embedding tables: which vectors take part, and blocks of them for matrix products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the vectors that can be compared.

    Vectors that are NULL or empty or hold a NULL or non-finite component are
    left out, and so are those of another length than the most frequent one.
    An id that repeats counts once, with its smallest vector; NULL ids are left
    out.
    """
    vectors = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    vectors = vectors.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
    length = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("vector") == (length.n if length else 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def parts_of(count: Column, most: int) -> Column:
    """Into how many parts to split ``count`` rows so that each holds about ``most``."""
    return F.greatest(F.lit(1), F.ceil(count / F.lit(most))).cast("int")


def block(*columns: str) -> Column:
    """Aggregate: the rows of a group as one array of structs, to be read by ``unpack``."""
    return F.collect_list(F.struct(*columns))


def unpack(column: pa.ListArray, row: int) -> list[np.ndarray]:
    """The fields of a block as arrays; a field of vectors becomes a matrix with one row per vector."""
    rows = column[row].values
    out = []
    for i in range(rows.type.num_fields):
        field = rows.field(i)
        if pa.types.is_list(field.type):
            out.append(field.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1))
        else:
            out.append(field.to_numpy(zero_copy_only=False))
    return out
