"""Bounded samples of labelled documents for fitting classifiers, and turning margins into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuppa.llm.shared import small_batches


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    max_rows: int) -> DataFrame:
    """``text`` and ``y`` (0 or 1) of at most ``max_rows`` labelled documents outside the held-out fold.

    The rows are those of the smallest id hashes, so that every run draws the
    same ones. ``calibration`` marks a quarter of them. Null labels and other
    values than 0 and 1 are left out.
    """
    small_batches(docs.sparkSession)
    known = labels.select(F.col("doc_id").cast("long").alias("_id"), F.col(label).cast("int").alias("y"))
    known = known.where(F.col("y").isin(0, 1) & (fold_of(F.col("_id"), folds) != held_out))
    drawn = known.withColumn("_order", F.xxhash64("_id")).orderBy("_order", "_id").limit(max_rows)
    return docs.select(F.col("doc_id").cast("long").alias("_id"), F.col("text").cast("string").alias("text")).join(
        F.broadcast(drawn), "_id").select("text", "y", (F.pmod("_order", F.lit(4)) == 0).alias("calibration"))


def logistic_fit(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of P(y = 1) = 1 / (1 + exp(-(slope * x + intercept))) by Newton's method.

    Targets are drawn slightly away from 0 and 1, which keeps the fit finite
    where the classes do not overlap.
    """
    positive = int(y.sum())
    target = np.where(y == 1, (positive + 1) / (positive + 2), 1 / (y.size - positive + 2))
    scale = float(np.std(x)) or 1.0
    design = np.stack([x / scale, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (target - p) - 1e-3 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        move = np.linalg.solve(hessian, gradient)
        beta += np.clip(move, -2, 2)
        if np.abs(move).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def probability(x: np.ndarray, slope: float, intercept: float) -> np.ndarray:
    """The fitted probability of label 1."""
    return 1 / (1 + np.exp(-np.clip(slope * x + intercept, -500, 500)))
