"""Sparse multinomial logistic regression, and bounded samples to train it on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows of ``df`` at most, chosen by a hash of ``key``; all rows if there are fewer. Rows that repeat the last key chosen all stay."""
    order = F.xxhash64(key)
    last = df.select(order.alias("h")).orderBy("h").limit(most).agg(F.max("h")).first()[0]
    return df.where(order <= F.lit(last if last is not None else 0))


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class FtrlClassifier:
    """Follow-the-regularised-leader with elastic-net penalties over hashed features."""

    def __init__(self, features: int, classes: int, rate: float = 0.5, l1: float = 0.01, l2: float = 0.01):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros((features, classes)), np.zeros((features, classes))
        self.temperature = 1.0

    def weights(self, rows=slice(None)) -> np.ndarray:
        """Weights of the given features: exactly zero where the data don't outweigh the L1 penalty."""
        z = self.z[rows]
        pull = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) > self.l1, pull / ((1 + np.sqrt(self.n[rows])) / self.rate + self.l2), 0.0)

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 5, seed: int = 7) -> "FtrlClassifier":
        """Learn from sparse examples (distinct feature numbers and their values), each round in another order."""
        order = np.random.default_rng(seed)
        for _ in range(rounds):
            for i in order.permutation(len(examples)):
                rows, values = examples[i]
                w = self.weights(rows)
                error = softmax(values @ w)
                error[labels[i]] -= 1
                slope = values[:, None] * error[None, :]
                grown = self.n[rows] + slope * slope
                self.z[rows] += slope - (np.sqrt(grown) - np.sqrt(self.n[rows])) / self.rate * w
                self.n[rows] = grown
        return self

    def calibrate(self, examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> "FtrlClassifier":
        """Choose the temperature under which examples not learned from are likeliest."""
        if examples:
            w = self.weights()
            logits = np.array([values @ w[rows] for rows, values in examples])
            grid = np.geomspace(0.05, 20, 61)
            loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
            self.temperature = float(grid[int(np.argmin(loss))])
        return self
