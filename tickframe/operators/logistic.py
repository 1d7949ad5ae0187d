"""Logistic regression on samples that are too many to keep in memory.

The minimised function is MLlib's: the weighted mean of the log loss plus ``reg_param / 2`` times the squares of the
coefficients of standardised features. A first pass over the samples gathers their moments. From these comes the curvature
at the start, and with it a solver needs about ten passes where one that starts without needs more than fifty. Each
pass serves the fits for all class weights. Tasks return sums only, so no pass depends on what fits into memory.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.sources.interim import setting

#: With more features than this, only the diagonal of the curvature is used: the whole of it grows with their square.
FULL_WIDTH = 1024
#: Feature values that a task holds at once.
BATCH_VALUES = 2_000_000
#: A fit ends when a step promises to lower the function by less than this share of it.
TOLERANCE = 1e-9
#: Steps from which the solver corrects the curvature.
MEMORY = 10

Solver = Generator[np.ndarray, tuple[float, np.ndarray], None]


def _summed(train: DataFrame, column: str, width: int, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(column, y)`` over batches of all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            sums = part(x, batch.column("y").to_numpy())
            total = sums if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    with setting(train.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(max(1, BATCH_VALUES // width))):
        sums = train.select(column, "y").mapInArrow(run, "sums binary").rdd.map(lambda row: np.frombuffer(row[0]))
        return sums.treeReduce(np.add)


def _moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Per class: the products of all features and a column of ones with each other, or for many features their sums and squares."""
    parts = []
    for k in (0, 1):
        rows = np.column_stack([x[y == k], np.ones(np.count_nonzero(y == k))])
        parts.append(rows.T @ rows if x.shape[1] <= FULL_WIDTH else np.stack([rows.sum(0), (rows * rows).sum(0)]))
    return np.stack(parts).ravel()


def _losses(x: np.ndarray, y: np.ndarray, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each point (coefficients, then intercept): the weighted log loss and its slopes."""
    margin = x @ points[:, :-1].T + points[:, -1]
    weight = np.where(y[:, None] == 1, weights, 1.0)
    small = np.exp(-np.abs(margin))
    loss = weight * (np.log1p(small) + np.maximum(margin, 0.0) - y[:, None] * margin)
    rest = weight * (np.where(margin >= 0, 1.0, small) / (1.0 + small) - y[:, None])
    return np.column_stack([loss.sum(0), rest.T @ x, rest.sum(0)]).ravel()


def _solver(curvature: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Steps that fit slopes, by the whole curvature or its diagonal; none for constant features."""
    if curvature.ndim == 2:
        inverse = np.linalg.pinv(curvature, hermitian=True)
        return lambda slope: inverse @ slope
    return lambda slope: slope / np.where(curvature > 0, curvature, 1.0)


def _descend(start: np.ndarray, solve: Callable[[np.ndarray], np.ndarray], max_iter: int, path: list) -> Solver:
    """L-BFGS from a known curvature: asks for value and slopes at the points it yields, and adds each step to ``path``."""
    point, steps = start, []
    value, slope = yield point
    path.append((value, point))
    for _ in range(max_iter):
        towards, shares = slope.copy(), []
        for step, change in reversed(steps):
            shares.append(step @ towards / (step @ change))
            towards -= shares[-1] * change
        towards = solve(towards)
        for (step, change), share in zip(steps, reversed(shares)):
            towards += (share - change @ towards / (step @ change)) * step
        gain, length = slope @ towards, 1.0
        if gain <= 2 * TOLERANCE * value:
            return
        while True:
            new = point - length * towards
            new_value, new_slope = yield new
            if new_value <= value - 1e-4 * length * gain:
                break
            length /= 2
            if length < 1e-6:  # rounding hides any further gain
                return
        if (new - point) @ (new_slope - slope) > 0:
            steps = [*steps, (new - point, new_slope - slope)][-MEMORY:]
        point, value, slope = new, new_value, new_slope
        path.append((value, point))


def fit(train: DataFrame, weights: Sequence[float], max_iter: int, reg_param: float, column: str = "features",
        expand: Callable[[np.ndarray], np.ndarray] = np.asarray) -> list[list[tuple[float, np.ndarray]]] | None:
    """Fit ``y`` (0 or 1) on the arrays of ``column`` once per weight of class 1.

    ``expand`` makes the features from these arrays, one row per sample, when they are stored in a shorter form.
    Returns for each weight the value and the point (coefficients, then intercept) at the start and after each step,
    or None when the rows aren't of both classes.
    """
    first = train.select(column).head()
    if first is None:
        return None
    # Distances from any one row keep digits that large, nearly constant features would lose, and make constant ones zero.
    origin = expand(np.array([first[0]], float))[0]
    width = len(origin)
    full = width <= FULL_WIDTH
    moments = _summed(train, column, width, lambda x, y: _moments(expand(x) - origin, y)).reshape(2, -1, width + 1)
    sums, squares = (moments[:, -1], np.diagonal(moments, axis1=1, axis2=2)) if full else (moments[:, 0], moments[:, 1])
    rows = sums[:, -1]
    if not rows.all():
        return None
    solvers, paths, penalties, totals = [], [], [], []
    for weight in weights:
        by_class = np.array([1.0, weight])
        total = by_class @ rows
        variance = (by_class @ squares - (by_class @ sums) ** 2 / total) / (total - by_class ** 2 @ rows / total)
        penalty = reg_param * np.maximum(variance, 0.0)
        penalty[-1] = 0.0
        share = weight * rows[1] / total
        bend = by_class * share * (1 - share) / total
        solve = _solver(np.tensordot(bend, moments, 1) + np.diag(penalty) if full else bend @ squares + penalty)
        start = np.zeros(width + 1)
        start[-1] = np.log(share / (1 - share))
        paths.append([])
        penalties.append(penalty)
        totals.append(total)
        solvers.append(_descend(start, solve, max_iter, paths[-1]))
    asked = {i: next(solver) for i, solver in enumerate(solvers)}
    while asked:
        order = list(asked)
        points, wanted = np.array([asked[i] for i in order]), np.array([weights[i] for i in order], float)
        found = _summed(train, column, width, lambda x, y: _losses(expand(x) - origin, y, points, wanted)).reshape(len(order), -1)
        for i, point, sums in zip(order, points, found):
            pull = penalties[i] * point
            try:
                asked[i] = solvers[i].send((sums[0] / totals[i] + pull @ point / 2, sums[1:] / totals[i] + pull))
            except StopIteration:
                del asked[i]
    return [[(value, np.append(point[:-1], point[-1] - point[:-1] @ origin)) for value, point in path] for path in paths]
