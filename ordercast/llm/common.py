"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordercast.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and read on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def add_columns(rows: DataFrame, schema: str, make: Callable, source: str = "text",
                keep: Sequence[str] | None = None) -> DataFrame:
    """``rows`` with columns computed from the column ``source``, batch by batch.

    ``make()`` runs once per task and returns a function from the list of a
    batch's values (None where null) to one list per column of ``schema``.
    Columns of ``rows`` named like a new one are replaced; ``keep`` names the
    columns to carry along (default: all).
    """
    new = StructType.fromDDL(schema)
    names = {f.name.lower() for f in new}
    carried = [c for c in (rows.columns if keep is None else keep) if c.lower() not in names]
    table = rows.select(*[F.col(f"`{c}`") for c in carried],
                        F.col(f"`{source}`").alias("__source"))
    out = StructType(table.schema.fields[:-1] + new.fields)

    def run(batches):
        compute = make()
        for batch in slices(batches):
            made = compute(batch.column(len(carried)).to_pylist())
            arrays = [pa.array(v, type=t) for v, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(carried)], *arrays], names=out.names)

    from pyspark.sql.pandas.types import to_arrow_type
    types = [to_arrow_type(f.dataType) for f in new]
    return table.mapInArrow(run, out)


def slices(batches, rows: int = 500):
    """Record batches in smaller ones, so that few texts at a time are Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def bounded_examples(rows: DataFrame, labels: DataFrame, label: str, per_class: int,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """At most ``per_class`` labelled texts of each class, chosen by a hash of the key.

    Returns (text, label, part): part alternates 0 and 1 within a class, so a
    model can be built from one half and calibrated on the other.  Only keys
    and labels are ranked; the chosen keys, bounded in number by
    ``per_class`` x classes, are then looked up in the texts.
    """
    table = (labels.select(F.col(key).alias("key"), F.col(label).alias("label"))
             .where("key is not null and label is not null"))
    # Thin each class to somewhat more than it gives before ranking what is left.
    counts = table.groupBy("label").agg(F.count("*").alias("size"))
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    order = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    chosen = (table.join(F.broadcast(counts), "label").where(draw < (1.2 * per_class + 100) / F.col("size"))
              .withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= per_class).select("key", "label", "rank"))
    texts = rows.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return (texts.join(F.broadcast(chosen), "key")
            .select("text", "label", (F.col("rank") % 2).alias("part")))


def random_slice(text: str, chars: int):
    """A column with a stretch of at most ``chars`` characters from anywhere in a text."""
    room = F.greatest(F.length(text) - chars, F.lit(0)) + 1
    return F.substr(F.col(text), F.pmod(F.xxhash64(text), room).cast("int") + 1, F.lit(chars))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.03) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression (the first is the intercept)."""
    x = np.c_[np.ones(len(features)), features]
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    for _ in range(40):
        p = probability(x, weights)
        curve = x.T @ (x * (p * (1 - p))[:, None]) + np.diag(penalty) + 1e-9 * np.eye(len(weights))
        step = np.linalg.solve(curve, x.T @ (labels - p) - penalty * weights)
        weights += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-7:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -40, 40)))
