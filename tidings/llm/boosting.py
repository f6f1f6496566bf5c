"""Calibrated boosted trees: fitted by Spark, applied to batches of rows in tasks."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Trees:
    """Boosted trees as plain arrays, and the isotonic steps from margin to probability."""

    prior: float = 0.0
    trees: list[tuple[float, np.ndarray]] = field(default_factory=list)
    margins: np.ndarray | None = None
    shares: np.ndarray | None = None

    def margin(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for weight, nodes in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (inner := nodes[at, 0] >= 0).any():
                feature, split = np.maximum(nodes[at, 0], 0).astype(np.int64), nodes[at, 1]
                down = np.where(rows[every, feature] <= split, nodes[at, 2], nodes[at, 3]).astype(np.int64)
                at = np.where(inner, down, at)
            total += weight * nodes[at, 1]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The calibrated share of positives among rows of the same margin."""
        if self.margins is None or not len(rows):
            return np.full(len(rows), self.prior)
        return np.interp(self.margin(rows), self.margins, self.shares)


def _parsed(description: str) -> list[tuple[float, np.ndarray]]:
    """Trees from their printed form: rows of (feature or -1, threshold or value, left, right)."""
    trees, nodes, open_ = [], [], []
    for line in description.splitlines():
        if m := re.search(r"Tree \d+ \(weight (\S+)\)", line):
            nodes, open_ = [], []
            trees.append((float(m[1]), nodes))
        elif m := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
            _attach(nodes, open_)
            open_.append(len(nodes))
            nodes.append([float(m[1]), float(m[2]), -1.0, -1.0])
        elif m := re.search(r"Predict: (\S+)", line):
            _attach(nodes, open_)
            nodes.append([-1.0, float(m[1]), -1.0, -1.0])
    return [(w, np.array(n)) for w, n in trees]


def _attach(nodes: list, open_: list[int]) -> None:
    """Hang the next node below the innermost node that lacks a child."""
    if open_:
        parent = nodes[open_[-1]]
        if parent[2] < 0:
            parent[2] = float(len(nodes))
        else:
            parent[3] = float(len(nodes))
            open_.pop()


def fit_trees(rows: DataFrame, trees: int = 20, depth: int = 3) -> Trees:
    """Fit boosted trees to ``features`` (array<double>) and ``label`` (0 or 1).

    Rows with ``calibrate`` true are kept from the trees and give the isotonic
    calibration. With one label only, the model is that label's share.
    """
    rows = rows.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"),
                       "calibrate").coalesce(4).cache()
    try:
        seen = rows.groupBy("calibrate", "label").count().collect()  # four rows at most
        n = {(r["calibrate"], r["label"]): r["count"] for r in seen}
        total = sum(n.values())
        prior = (n.get((False, 1.0), 0) + n.get((True, 1.0), 0)) / total if total else 0.0
        if not n.get((False, 0.0)) or not n.get((False, 1.0)):
            return Trees(prior)
        model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1, maxBins=64).fit(
            rows.filter("not calibrate"))
        # Small samples may lack a label in the calibration part; then all rows calibrate.
        part = rows.filter("calibrate") if n.get((True, 0.0)) and n.get((True, 1.0)) else rows
        steps = IsotonicRegression(featuresCol="margin").fit(model.transform(part).select(
            "label", vector_to_array("rawPrediction")[1].alias("margin")))
        return Trees(prior, _parsed(model.toDebugString), steps.boundaries.toArray(), steps.predictions.toArray())
    finally:
        rows.unpersist()
