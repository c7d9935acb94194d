"""Many logistic fits at once, by Newton's method on sparse rows.

A grid search fits the same rows again and again: with each fold left out, for each C.
Here every pass over the rows serves all fits that still run, so the number of passes is that of the slowest fit.

The rows are held as sparse gram counts, some thousands to a block. A fit has its own
vocabulary, inverse document frequencies and scales; they are applied to the shared counts within
the pass.

Up to ``WHOLE_HESSIAN`` columns, a block becomes one matrix (:class:`Sheet`) that all fits multiply together. Loss and gradient
are exact in every pass; the Hessian, which costs far more, is summed up again only where the log-odds have moved since.

With more columns, no matrix with the square of all of them is ever built: the Newton system is solved by conjugate
gradients, each step of which is one pass that multiplies the Hessian by a vector. The exact Hessian of the
``DENSE_COLUMNS`` most frequent columns starts them off, so that few steps are needed.

Objectives (the intercept is the last column, penalised like the rest)::

    l2: 0.5 * |beta|^2 + C * sum_i s_i * log(1 + exp(-z_i * x_i . beta))
    l1:       |beta|_1 + C * sum_i s_i * log(1 + exp(-z_i * x_i . beta))
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reqsift.operators.gram_counts import GramFinder, pieces

DENSE_COLUMNS = 384
WHOLE_HESSIAN = 1_024  # up to so many columns, all of them are dense
BLOCK_ROWS = 2_048
PARTS_PER_CORE = 3
PACKED_BLOCKS = 32  # the scores of so many blocks are packed together
STEP_GAIN = 0.01
LEFT_GAIN = 1e-11  # of the objective: conjugate gradients do not go on for less
STALE_SHIFT = 0.05  # a Hessian serves until the log-odds have moved by so much

BLOCK_SCHEMA = "fold binary, y binary, method binary, sizes binary, grams binary, counts binary, numeric binary"


@dataclass
class FitSpace:
    """How one fit sees the shared columns: grams, then methods, numeric columns and the intercept.

    ``scale`` has the factor of each column (0: the fit does not have it); ``held_out`` is the
    fold it leaves out, if any; ``weights`` has the row weight of label 0 and of label 1.
    """

    scale: np.ndarray
    weights: tuple[float, float]
    held_out: int | None = None


def as_blocks(rows: DataFrame, methods: list[str], grams: dict[str, int]) -> DataFrame:
    """``rows`` (fold, y, method, text, numeric) as blocks with the counts of the numbered ``grams``.

    ``text`` is in lower case; every method must be one of ``methods``.
    """
    method = {m: i for i, m in enumerate(methods)}
    sent = rows.sparkSession.sparkContext.broadcast(grams)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = GramFinder(sent.value)
        for batch in pieces(batches, "text"):
            for lo in range(0, batch.num_rows, BLOCK_ROWS):
                yield block(batch.slice(lo, BLOCK_ROWS), finder)

    def block(batch: pa.RecordBatch, finder: GramFinder) -> pa.RecordBatch:
        sizes, found, counts = finder.count(batch.column("text").to_pylist())
        columns = {
            "fold": batch.column("fold").to_numpy().astype("<i4"),
            "y": batch.column("y").to_numpy().astype("<f8"),
            "method": np.array([method[m] for m in batch.column("method").to_pylist()], dtype="<i4"),
            "sizes": sizes.astype("<i4"), "grams": _narrowed(found), "counts": _narrowed(counts),
            "numeric": batch.column("numeric").flatten().to_numpy(zero_copy_only=False).astype("<f8"),
        }
        return pa.RecordBatch.from_pydict({k: pa.array([v.tobytes()], pa.binary()) for k, v in columns.items()})

    return rows.select("fold", "y", "method", "text", "numeric").mapInArrow(blocks, BLOCK_SCHEMA)


def _narrowed(numbers: np.ndarray) -> np.ndarray:
    """Whole ``numbers`` from 0 on, in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))).newbyteorder("<"))


@dataclass
class Block:
    """Some rows of the training table."""

    fold: np.ndarray
    y: np.ndarray
    method: np.ndarray
    sizes: np.ndarray  # grams per row
    grams: np.ndarray
    counts: np.ndarray
    numeric: np.ndarray  # one row each

    @classmethod
    def rows_of(cls, batches: Iterator[pa.RecordBatch], n_numeric: int) -> Iterator[Block]:
        types = {"fold": "<i4", "y": "<f8", "method": "<i4", "sizes": "<i4", "numeric": "<f8"}
        for batch in batches:
            for row in batch.to_pylist():
                columns = {name: np.frombuffer(row[name], dtype=t) for name, t in types.items()}
                found = max(1, int(columns["sizes"].sum()))
                columns |= {name: np.frombuffer(row[name], dtype=f"<u{len(row[name]) // found or 1}") for name in ("grams", "counts")}
                columns["numeric"] = columns["numeric"].reshape(-1, n_numeric) if n_numeric else np.zeros((len(columns["y"]), 0))
                yield cls(**columns)


class View:
    """The rows of a block that a fit learns from, or all of them, as the fit sees them."""

    def __init__(self, block: Block, fit: FitSpace, n_grams: int, n_methods: int, all_rows: bool = False):
        self.block, self.fit, self.n_grams, self.n_methods = block, fit, n_grams, n_methods
        self.row = np.repeat(np.arange(len(block.y)), block.sizes)
        values = block.counts * fit.scale[block.grams]
        norm = np.sqrt(np.bincount(self.row, values * values, len(block.y)))
        self.values = values / np.where(norm > 0, norm, 1.0)[self.row]
        self.known = fit.scale[n_grams + block.method]
        self.numeric = block.numeric * fit.scale[n_grams + n_methods : -1]
        self.matrix: np.ndarray | None = None
        self.weight = np.where(block.y > 0, fit.weights[1], fit.weights[0])
        if fit.held_out is not None and not all_rows:
            self.weight = self.weight * (block.fold != fit.held_out)

    def times(self, v: np.ndarray) -> np.ndarray:
        g, m = self.n_grams, self.n_methods
        grams = np.bincount(self.row, self.values * v[self.block.grams], len(self.block.y))
        return grams + self.known * v[g + self.block.method] + self.numeric @ v[g + m : -1] + v[-1]

    def summed(self, r: np.ndarray) -> np.ndarray:
        """The transposed rows times ``r``."""
        grams = np.bincount(self.block.grams, self.values * r[self.row], self.n_grams)
        methods = np.bincount(self.block.method, self.known * r, self.n_methods)
        return np.concatenate((grams, methods, self.numeric.T @ r, [r.sum()]))

    def dense(self, place: np.ndarray, width: int) -> np.ndarray:
        """The columns with a ``place`` (from 0 on; others have -1) as a matrix, built once."""
        if self.matrix is not None:
            return self.matrix
        g, m, n = self.n_grams, self.n_methods, len(self.block.y)
        out = np.zeros((n, width + 1))  # the last column takes what has no place
        out[self.row, place[self.block.grams]] = self.values
        out[np.arange(n), place[g + self.block.method]] = self.known
        for k in range(self.numeric.shape[1]):
            out[:, place[g + m + k]] = self.numeric[:, k]
        out[:, place[-1]] = 1.0
        self.matrix = out[:, :width]
        return self.matrix


class Sheet:
    """A block as one matrix over the shared columns, for several models at once: fit numbers ``of`` and a row of coefficients each."""

    def __init__(self, block: Block, fits: list[FitSpace], n_grams: int, n_methods: int):
        n, g = len(block.y), n_grams
        self.block, self.fits, self.n_grams = block, fits, g
        self.counts = np.zeros((n, g))
        self.counts[np.repeat(np.arange(n), block.sizes), block.grams] = block.counts
        self.others = np.concatenate((block.method[:, None] == np.arange(n_methods), block.numeric, np.ones((n, 1))), axis=1)
        self.scale = np.stack([f.scale for f in fits])
        norm = np.sqrt(self.counts**2 @ (self.scale[:, :g] ** 2).T)
        self.norm = np.where(norm > 0, norm, 1.0)

    def log_odds(self, of: list[int], betas: np.ndarray) -> np.ndarray:
        """One column per model."""
        scaled, g = betas * self.scale[of], self.n_grams
        return self.counts @ scaled[:, :g].T / self.norm[:, of] + self.others @ scaled[:, g:].T

    def weights(self, of: list[int]) -> np.ndarray:
        """What each row weighs in the fit of each model; 0 in the fold that it leaves out."""
        columns = []
        for fit in (self.fits[i] for i in of):
            weight = np.where(self.block.y > 0, fit.weights[1], fit.weights[0])
            columns.append(weight if fit.held_out is None else weight * (self.block.fold != fit.held_out))
        return np.stack(columns, axis=1)

    def summed(self, of: list[int], r: np.ndarray) -> np.ndarray:
        """Per model, its transposed rows times its column of ``r``."""
        return np.concatenate(((r / self.norm[:, of]).T @ self.counts, r.T @ self.others), axis=1) * self.scale[of]

    def hessian(self, fit: int, curve: np.ndarray) -> np.ndarray:
        root = np.sqrt(curve)[:, None]
        rows = np.concatenate((self.counts * (root / self.norm[:, [fit]]), self.others * root), axis=1)
        return rows.T @ rows * np.outer(self.scale[fit], self.scale[fit])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -z))


class Rows:
    """The blocks of a training table, and the passes over them."""

    def __init__(self, blocks: DataFrame, fits: list[FitSpace], n_grams: int, n_methods: int, n_numeric: int, frequency: np.ndarray):
        self.blocks, self.n_grams, self.n_methods, self.n_numeric = blocks, n_grams, n_methods, n_numeric
        self.fits = blocks.sparkSession.sparkContext.broadcast(fits)
        self.width = len(frequency) if len(frequency) <= WHOLE_HESSIAN else DENSE_COLUMNS
        self.dense = np.sort(np.argsort(-frequency, kind="stable")[: self.width])
        self.place = np.full(len(frequency), -1)
        self.place[self.dense] = np.arange(self.width)

    def few_parts(self) -> DataFrame:
        """The blocks in a few partitions per core, as each partition sends sums as large as all Hessians."""
        return self.blocks.coalesce(PARTS_PER_CORE * self.blocks.sparkSession.sparkContext.defaultParallelism)

    def _total(self, wanted: object, part: Callable[[Block, list[FitSpace], object], np.ndarray]) -> np.ndarray:
        """Sum ``part(block, fits, wanted)`` over all blocks."""
        fits, n = self.fits, self.n_numeric
        sent = self.blocks.sparkSession.sparkContext.broadcast(wanted)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for block in Block.rows_of(batches, n):
                own = part(block, fits.value, sent.value)
                total = own if total is None else np.add(total, own, out=total)
            if total is not None:
                yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]}, pa.schema([("sums", pa.binary())]))

        parts = self.few_parts().mapInArrow(sums, "sums binary").rdd.map(lambda r: np.frombuffer(r["sums"], dtype=np.float64))
        total = parts.treeReduce(np.add)
        sent.unpersist()
        return total

    def _pass(self, wanted: dict[int, tuple[int, tuple]], part: Callable[[View, tuple], np.ndarray]) -> dict[int, np.ndarray]:
        """Sum ``part(rows as the fit sees them, arguments)`` over all blocks, for each key of ``wanted`` (fit, arguments)."""
        g, m = self.n_grams, self.n_methods

        def parts(block: Block, fits: list[FitSpace], wanted: dict[int, tuple[int, tuple]]) -> np.ndarray:
            found = {}
            for number in sorted({fit for fit, _ in wanted.values()}):
                view = View(block, fits[number], g, m)
                found |= {key: part(view, arguments) for key, (fit, arguments) in wanted.items() if fit == number}
            return np.concatenate([found[k] for k in sorted(found)])

        return dict(zip(sorted(wanted), np.split(self._total(wanted, parts), len(wanted))))

    @property
    def whole(self) -> bool:
        """Whether Hessians cover all columns."""
        return self.width == len(self.place)

    def slopes(self, at: dict[int, tuple[int, np.ndarray, bool]]) -> dict[int, tuple[float, np.ndarray, np.ndarray | None]]:
        """Per key (fit, coefficients, whether the Hessian is wanted): loss, gradient and Hessian, over all columns."""
        g, m, d = self.n_grams, self.n_methods, len(self.place)
        keys = sorted(at)
        place = {k: (at[k][0], at[k][1].tobytes()) for k in keys}
        curved = {place[k]: i for i, k in enumerate(keys) if at[k][2]}  # searches for several C begin at one place, with one Hessian

        def part(block: Block, fits: list[FitSpace], wanted: tuple[list[int], np.ndarray]) -> np.ndarray:
            of, betas = wanted
            sheet, y = Sheet(block, fits, g, m), block.y[:, None]
            z, s = sheet.log_odds(of, betas), sheet.weights(of)
            p = _sigmoid(z)
            loss = np.sum(s * (np.logaddexp(0.0, z) - y * z), axis=0)
            curve = s * p * (1 - p)
            return np.concatenate((loss, sheet.summed(of, s * (p - y)).ravel(), *[sheet.hessian(of[i], curve[:, i]).ravel() for i in curved.values()]))

        total = self._total(([at[k][0] for k in keys], np.stack([at[k][1] for k in keys])), part)
        losses, gradients, hessians = np.split(total, [len(keys), len(keys) * (1 + d)])
        summed = dict(zip(curved, hessians.reshape(-1, d, d)))
        hessian = {i: summed[place[k]] for i, k in enumerate(keys) if at[k][2]}
        return {k: (losses[i], gradients.reshape(-1, d)[i], hessian.get(i)) for i, k in enumerate(keys)}

    def evaluate(self, at: dict[int, tuple[int, np.ndarray, bool]]) -> dict[int, tuple[float, np.ndarray, np.ndarray, np.ndarray]]:
        """Per key (fit, coefficients, whether to go on from there): loss, gradient, diagonal of the Hessian and the Hessian of the dense columns.

        The last three are 0 where the search does not go on.
        """
        place, width = self.place, self.width

        def part(view: View, arguments: tuple) -> np.ndarray:
            z, y, s = view.times(arguments[0]), view.block.y, view.weight
            loss = np.sum(s * (np.logaddexp(0.0, z) - y * z))
            if not arguments[1]:
                return np.concatenate(([loss], np.zeros(2 * len(place) + width * width)))
            p = _sigmoid(z)
            curve = s * p * (1 - p)
            dense = view.dense(place, width) * np.sqrt(curve)[:, None]
            squares = np.concatenate((
                np.bincount(view.block.grams, view.values**2 * curve[view.row], view.n_grams),
                np.bincount(view.block.method, view.known**2 * curve, view.n_methods), (view.numeric**2).T @ curve, [curve.sum()],
            ))
            return np.concatenate(([loss], view.summed(s * (p - y)), squares, (dense.T @ dense).ravel()))

        d = len(place)
        found = self._pass({k: (fit, (beta, go_on)) for k, (fit, beta, go_on) in at.items()}, part)
        return {k: (f[0], f[1 : d + 1], f[d + 1 : 2 * d + 1], f[2 * d + 1 :].reshape(width, width)) for k, f in found.items()}

    def curvature(self, along: dict[int, tuple[int, np.ndarray, np.ndarray]]) -> dict[int, np.ndarray]:
        """Per key (fit, coefficients, direction): the Hessian of the loss times the direction."""

        def part(view: View, arguments: tuple) -> np.ndarray:
            p = _sigmoid(view.times(arguments[0]))
            return view.summed(view.weight * p * (1 - p) * view.times(arguments[1]))

        return self._pass({k: (fit, (beta, v)) for k, (fit, beta, v) in along.items()}, part)

    def scores(self, models: list[tuple[int, np.ndarray]]) -> DataFrame:
        """The scores of every row under every model (fit, coefficients), packed some thousands to a row.

        ``model`` is its number, ``held_out`` tells whether its fit left the rows out, ``scores`` and ``labels`` are float64 and
        uint8 numbers. A higher ``slice`` has higher scores only.
        """
        fits, g, m, n, whole = self.fits, self.n_grams, self.n_methods, self.n_numeric, self.whole
        sent = self.blocks.sparkSession.sparkContext.broadcast(models)

        def log_odds(block: Block) -> np.ndarray:
            if whole:
                return Sheet(block, fits.value, g, m).log_odds([fit for fit, _ in sent.value], np.stack([beta for _, beta in sent.value]))
            return np.stack([View(block, fits.value[fit], g, m, all_rows=True).times(beta) for fit, beta in sent.value], axis=1)

        def packed(blocks: list[tuple[Block, np.ndarray]]) -> pa.RecordBatch:
            y = np.concatenate([b.y for b, _ in blocks]).astype(np.uint8)
            fold, odds = np.concatenate([b.fold for b, _ in blocks]), np.concatenate([z for _, z in blocks])
            out = []
            for number, (fit, _) in enumerate(sent.value):
                left_out, z = fits.value[fit].held_out, odds[:, number]
                place = np.clip(np.floor(8 * z), -128, 127).astype(np.int64) + 256 * (fold == (-1 if left_out is None else left_out))
                order = np.argsort(place, kind="stable")
                starts = np.flatnonzero(np.diff(place[order], prepend=-1_000))
                for rows in np.split(order, starts[1:]):
                    held_out, part = divmod(int(place[rows[0]]) + 128, 256)
                    out.append((number, bool(held_out), part, _sigmoid(z[rows]).tobytes(), y[rows].tobytes()))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["model", "held_out", "slice", "scores", "labels"])

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting = []
            for block in Block.rows_of(batches, n):
                waiting.append((block, log_odds(block)))
                if len(waiting) == PACKED_BLOCKS:
                    yield packed(waiting)
                    waiting = []
            if waiting:
                yield packed(waiting)

        return self.blocks.mapInArrow(score, "model long, held_out boolean, slice long, scores binary, labels binary")


@dataclass
class _State:
    fit: int
    c: float
    beta: np.ndarray
    value: float = np.inf
    gradient: np.ndarray | None = None
    diagonal: np.ndarray | None = None
    hessian: np.ndarray | None = None
    step: np.ndarray | None = None
    target: np.ndarray | None = None  # beta + step, with exact zeros
    length: float = 1.0
    shift: float = np.inf  # how far the log-odds have moved since the Hessian was summed up

    def next_shift(self) -> float:
        """``shift`` after the next step: its mean square over the rows, weighted by their curvature, comes from the Hessian."""
        if self.step is None or self.hessian is None:
            return np.inf
        step = self.length * self.step
        return self.shift + math.sqrt(max(0.0, step @ self.hessian @ step) / self.hessian[-1, -1])

    def learn(self, change: np.ndarray) -> None:
        """Correct the Hessian along the last step, where the gradient had this ``change`` (the update of Broyden, Fletcher, Goldfarb and Shanno)."""
        step = self.length * self.step
        foreseen = self.hessian @ step
        if min(step @ change, step @ foreseen) > 0:
            self.hessian = self.hessian + np.outer(change, change) / (step @ change) - np.outer(foreseen, foreseen) / (step @ foreseen)

    def tried(self) -> np.ndarray:
        if self.target is not None and self.length == 1.0:
            return self.target
        return self.beta if self.step is None else self.beta + self.length * self.step


def minimise(
    rows: Rows, wanted: list[tuple[int, float]], penalty: str = "l2", starts: list[np.ndarray] | None = None, max_iter: int = 60, tol: float = 1e-7
) -> list[np.ndarray]:
    """The coefficients that minimise the objective, for each (fit, C) of ``wanted``, sought from its own of ``starts`` (0 if None).

    Steps that don't lower an objective are halved. Raises ``ValueError`` for another penalty, or for
    "l1" with more than ``WHOLE_HESSIAN`` columns, and ``RuntimeError`` if a fit does not converge in ``max_iter`` passes.
    """
    if penalty not in ("l1", "l2"):
        raise ValueError(f"unknown penalty {penalty!r}; expected 'l1' or 'l2'")
    size = len(rows.place)
    if penalty == "l1" and size > rows.width:
        raise ValueError(f"the l1 penalty takes at most {WHOLE_HESSIAN} columns; set max_features")
    cost = (lambda b: 0.5 * b @ b) if penalty == "l2" else (lambda b: np.abs(b).sum())
    states = {k: _State(fit, c, np.zeros(size) if starts is None else starts[k]) for k, (fit, c) in enumerate(wanted)}
    running = dict(states)
    for _ in range(max_iter):
        tried = {k: s.tried() for k, s in running.items()}
        ending = {k: s.step is not None and np.abs(s.length * s.step).max() <= tol * max(1.0, np.abs(s.beta).max()) for k, s in running.items()}
        stepped = []
        shifts = {k: s.next_shift() if rows.whole else np.inf for k, s in running.items()}
        renewed = {k: not ending[k] and shifts[k] > STALE_SHIFT for k in running}
        if rows.whole:
            slopes = rows.slopes({k: (running[k].fit, b, renewed[k]) for k, b in tried.items()})
            found = {k: (loss, gradient, None if h is None else np.diag(h), h) for k, (loss, gradient, h) in slopes.items()}
        else:
            found = rows.evaluate({k: (running[k].fit, b, renewed[k]) for k, b in tried.items()})
        for k, (loss, gradient, diagonal, hessian) in found.items():
            s = running[k]
            value = cost(tried[k]) + s.c * loss
            # Where columns are nearly alike, l1 coefficients may still shift when nothing is left to gain.
            # An older Hessian needs more passes for the same, so each of them gains less.
            small = ending[k] or penalty == "l1" and 0 <= s.value - value <= (1e-8 if s.shift == 0 else 1e-12) * abs(value)
            if value <= s.value + 1e-12 * abs(value):
                s.beta, s.value = tried[k], value
                if hessian is not None:
                    s.diagonal, s.hessian, s.shift = s.c * diagonal, s.c * hessian, 0.0
                elif not ending[k]:
                    s.learn(s.c * gradient - s.gradient)
                    s.shift = shifts[k]
                s.gradient = s.c * gradient
                stepped.append(k)
            elif not small:
                s.length /= 2
                s.shift = np.inf
                continue
            if small:
                del running[k]
        turning = {k: running[k] for k in stepped if k in running}
        if penalty == "l2":
            _solve(rows, turning)
        else:
            for s in turning.values():
                s.target = _l1_target(s)
                s.step = s.target - s.beta
        for s in turning.values():
            s.length = 1.0
        if not running:
            return [s.beta for s in states.values()]
    raise RuntimeError(f"{len(running)} logistic fits did not converge in {max_iter} passes")


def _solve(rows: Rows, states: dict[int, _State], max_steps: int = 200) -> None:
    """Set each state's Newton step, by conjugate gradients in common passes."""
    dense = rows.dense
    near, left, along, size = {}, {}, {}, {}
    for k, s in states.items():
        inverse = np.linalg.inv(s.hessian + np.eye(len(dense)))

        def start(r: np.ndarray, s: _State = s, inverse: np.ndarray = inverse) -> np.ndarray:
            out = r / (1 + s.diagonal)
            out[dense] = inverse @ r[dense]
            return out

        near[k], left[k] = start, -(s.beta + s.gradient)
        s.step = np.zeros(len(left[k]))
        along[k] = start(left[k])
        size[k] = left[k] @ along[k]
        if len(dense) == len(rows.place):
            s.step = along.pop(k)
    # Twice what is left to gain, about, is the size of the start; a step need not be exact to win most of it.
    enough = {k: max(STEP_GAIN * size[k], LEFT_GAIN * s.value) for k, s in states.items()}
    for _ in range(max_steps):
        along = {k: v for k, v in along.items() if size[k] > enough[k]}
        if not along:
            return
        for k, curved in rows.curvature({k: (states[k].fit, states[k].beta, v) for k, v in along.items()}).items():
            s, v = states[k], along[k]
            curved = v + s.c * curved
            far = size[k] / (v @ curved)
            s.step += far * v
            left[k] -= far * curved
            ahead = near[k](left[k])
            new = left[k] @ ahead
            along[k], size[k] = ahead + new / size[k] * v, new


def _l1_target(s: _State, tol: float = 1e-7) -> np.ndarray:
    """The minimum of the quadratic model around ``s.beta`` plus the l1 penalty.

    Overlapping grams are nearly alike, which holds up coordinate descent. So the signs of the coefficients are
    searched instead: with the signs given, the non-zero coefficients solve a linear system; a
    coefficient that would change its sign on the way stops at 0 if that is lower.
    """
    hessian, x = s.hessian, s.beta.copy()
    constant = s.gradient - hessian @ x
    ridge = 1e-10 * max(1.0, np.diag(hessian).max())

    def cost(v: np.ndarray) -> float:
        return 0.5 * v @ (hessian @ v) + constant @ v + np.abs(v).sum()

    signs, spent = np.sign(x), np.zeros(len(x), dtype=bool)
    for _ in range(20 * len(x)):
        slope = hessian @ x + constant
        active = np.flatnonzero(signs)
        if not len(active) or np.abs(slope[active] + signs[active]).max() <= tol * max(1.0, np.abs(constant).max()):
            steepest = np.argmax(np.where((signs == 0) & ~spent, np.abs(slope), 0.0))
            if signs[steepest] or spent[steepest] or abs(slope[steepest]) <= 1 + tol * max(1.0, np.abs(constant).max()):
                break
            signs[steepest], spent[steepest] = -np.sign(slope[steepest]), True
            active = np.flatnonzero(signs)
        goal = np.zeros(len(x))
        within = hessian[np.ix_(active, active)] + ridge * np.eye(len(active))
        goal[active] = np.linalg.solve(within, -(constant + signs)[active])
        crossing = active[(x[active] != 0) & (np.sign(goal[active]) != np.sign(x[active]))]
        ways = [goal]
        for share in np.unique(x[crossing] / (x[crossing] - goal[crossing])):
            way = x + share * (goal - x)
            way[crossing[np.isclose(x[crossing] / (x[crossing] - goal[crossing]), share)]] = 0.0
            ways.append(way)
        best = min(ways, key=cost)
        if cost(best) < cost(x):
            x, spent = best, np.zeros(len(x), dtype=bool)
        elif not spent.any():
            break
        signs = np.sign(x)  # without a gain, the next steepest coefficient has its turn
    return x
