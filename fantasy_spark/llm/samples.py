"""Held-out folds and bounded training samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(key: str = "doc_id", folds: int = FOLDS) -> Column:
    """The fold of a row: the crc32 of its key as text, modulo ``folds``; null for a null key."""
    return F.crc32(F.col(key).cast("string")) % folds


def held_out(key: str = "doc_id") -> Column:
    """True for rows of fold 0, which no model learns from."""
    return F.coalesce(fold(key) == 0, F.lit(False))


def bounded_sample(rows: DataFrame, by: str, per_group: int, key: str = "doc_id") -> DataFrame:
    """About ``per_group`` rows of each value of ``by``, chosen by a hash of ``key``.

    The group sizes are counted over all rows and collected, so ``by`` must be a
    label with few values.  Rows are then kept by a threshold on the hash, which
    needs no shuffle and gives the same rows on every run.
    """
    sizes = rows.groupBy(by).count().collect()
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    kept = [F.col(by).eqNullSafe(F.lit(r[by])) & (draw < per_group / r["count"]) for r in sizes]
    return rows.filter(reduce(Column.__or__, kept, F.lit(False)))
