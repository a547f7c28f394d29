"""Small helpers for DataFrames whose columns are not known in advance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.sources.locations import checkpoint_path


def free_name(frame: DataFrame, wish: str) -> str:
    """``wish``, lengthened until no column of the frame has that name."""
    taken = {c.lower() for c in frame.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def columns_except(frame: DataFrame, names) -> list[Column]:
    """The frame's columns, without those that have one of ``names`` in any case."""
    left_out = {n.lower() for n in names}
    return [column(frame, c) for c in frame.columns if c.lower() not in left_out]


def column(frame: DataFrame, name: str) -> Column:
    return frame["`" + name.replace("`", "``") + "`"]


def with_fields(frame: DataFrame, struct: Column, names) -> DataFrame:
    """The frame with the fields of a struct as columns; they replace columns of the same names."""
    held = free_name(frame, "_fields")
    wide = frame.select(*columns_except(frame, names), struct.alias(held))
    return wide.select(*columns_except(wide, [held]), *(F.col(f"{held}.{n}").alias(n) for n in names))


def cut_lineage(frame: DataFrame) -> DataFrame:
    """The frame's rows, written once to the shared checkpoint folder, so that lost executors cost no recomputation."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_path(frame.sparkSession, "lineage"))
    return frame.checkpoint()
