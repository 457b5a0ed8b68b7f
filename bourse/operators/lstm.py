"""The next-close forecaster's network in NumPy: two LSTM layers and two dense layers.

Shapes follow the forecaster: input ``(batch, 60, 1)``, LSTM of 50 units
returning the sequence, LSTM of 50 units returning the last state, dense 25,
dense 1, all dense layers linear. Gates are ordered input, forget, cell,
output. Parameters travel as one flat float64 vector (31,901 values), so a
Spark task can receive them in a broadcast and return them as one array.
"""

from __future__ import annotations

import numpy as np

UNITS = (50, 50)
DENSE = 25


def shapes(n_in: int = 1, units=UNITS, dense: int = DENSE):
    h1, h2 = units
    return [
        ("W1", (n_in, 4 * h1)), ("U1", (h1, 4 * h1)), ("b1", (4 * h1,)),
        ("W2", (h1, 4 * h2)), ("U2", (h2, 4 * h2)), ("b2", (4 * h2,)),
        ("D1", (h2, dense)), ("c1", (dense,)), ("D2", (dense, 1)), ("c2", (1,)),
    ]


def unpack(flat: np.ndarray, n_in: int = 1) -> dict:
    out, k = {}, 0
    for name, shp in shapes(n_in):
        size = int(np.prod(shp))
        out[name] = flat[k:k + size].reshape(shp)
        k += size
    return out


def pack(params: dict, n_in: int = 1) -> np.ndarray:
    return np.concatenate([params[name].ravel() for name, _ in shapes(n_in)])


def init(seed: int = 42, n_in: int = 1) -> np.ndarray:
    """Glorot-uniform inputs, orthogonal recurrences, zero biases with forget bias 1."""
    rng = np.random.default_rng(seed)
    p = {}
    for name, shp in shapes(n_in):
        if name.startswith("b") or name.startswith("c"):
            p[name] = np.zeros(shp)
        elif name.startswith("U"):
            a = rng.normal(size=(shp[1], shp[0]))
            q, _ = np.linalg.qr(a)
            p[name] = q.T[:, :shp[1]] if q.shape[0] >= shp[1] else q.T
            p[name] = p[name].reshape(shp)
        else:
            lim = np.sqrt(6.0 / (shp[0] + shp[1]))
            p[name] = rng.uniform(-lim, lim, size=shp)
    for b, h in (("b1", UNITS[0]), ("b2", UNITS[1])):
        p[b][h:2 * h] = 1.0
    return pack(p, n_in)


def _layer(p: dict, k: int) -> np.ndarray:
    """A layer's weights as one matrix, which takes the last output, the input and a 1 to the gates."""
    return np.concatenate([p[f"U{k}"], p[f"W{k}"], p[f"b{k}"][None]])


def _lstm_forward(x, V):
    """Outputs of a layer for ``x`` of shape (steps, inputs, batch), and what its gradient needs."""
    steps, n_in, bsz = x.shape
    n = V.shape[1] // 4
    # A sigmoid is a halved and raised tanh of half its input, so one call does all four gates.
    half = np.full((4 * n, 1), 0.5, V.dtype)
    half[2 * n:3 * n] = 1
    to_gates = V.T * half
    taken = np.ones((steps + 1, n + n_in + 1, bsz), V.dtype)  # last output, input and 1 of each step
    taken[0, :n], taken[:-1, n:-1] = 0, x
    gates = np.empty((steps, 4 * n, bsz), V.dtype)
    c, tc = np.zeros((steps + 1, n, bsz), V.dtype), np.empty((steps, n, bsz), V.dtype)
    for t in range(steps):
        z = gates[t]
        np.matmul(to_gates, taken[t], out=z)
        np.tanh(z, out=z)
        for sigmoid in (z[:2 * n], z[3 * n:]):
            sigmoid *= 0.5
            sigmoid += 0.5
        np.multiply(z[n:2 * n], c[t], out=c[t + 1])
        c[t + 1] += z[:n] * z[2 * n:3 * n]
        np.tanh(c[t + 1], out=tc[t])
        np.multiply(z[3 * n:], tc[t], out=taken[t + 1, :n])
    return taken[1:, :n], (taken, c, tc, gates)


def _lstm_backward(dh_seq, cache, V):
    """Gradients of a layer's inputs and weights, given dL/dh for every step (zeros where its output is unused)."""
    taken, c, tc, gates = cache
    steps, n, bsz = tc.shape
    dV, dz = np.zeros_like(V), np.empty((4 * n, bsz), V.dtype)
    d_taken = np.zeros_like(taken)
    dc_next = np.zeros((n, bsz), V.dtype)
    for t in range(steps - 1, -1, -1):
        z = gates[t]
        i, f, g, o = z[:n], z[n:2 * n], z[2 * n:3 * n], z[3 * n:]
        dh = dh_seq[t] + d_taken[t + 1, :n]
        dc = dh * o
        dc *= 1 - tc[t] * tc[t]
        dc += dc_next
        np.subtract(1, z, out=dz)
        dz *= z
        dz[:n] *= dc * g
        dz[n:2 * n] *= dc * c[t]
        np.multiply(1 - g * g, dc * i, out=dz[2 * n:3 * n])
        dz[3 * n:] *= dh * tc[t]
        dV += taken[t] @ dz.T
        np.matmul(V, dz, out=d_taken[t])
        dc_next = dc * f
    return d_taken[:-1, n:-1], dV


def _by_step(x: np.ndarray) -> np.ndarray:
    """Windows of shape (batch, steps) or (batch, steps, inputs) as (steps, inputs, batch)."""
    return np.moveaxis(x.reshape(x.shape[0], x.shape[1], -1), 0, 2)


def predict(flat: np.ndarray, x: np.ndarray, rows: int = 256) -> np.ndarray:
    """Forecasts for windows ``x`` of shape (batch, steps) or (batch, steps, 1).

    ``rows`` windows are run at once, so memory doesn't grow with the batch.
    """
    p = unpack(flat)
    out = np.empty(len(x))
    for at in range(0, len(x), rows):
        h1, _ = _lstm_forward(_by_step(x[at:at + rows]), _layer(p, 1))
        h2, _ = _lstm_forward(h1, _layer(p, 2))
        out[at:at + rows] = ((h2[-1].T @ p["D1"] + p["c1"]) @ p["D2"] + p["c2"])[:, 0]
    return out


def loss_and_grad(flat: np.ndarray, x: np.ndarray, y: np.ndarray):
    """Mean squared error of a batch and its gradient as a flat vector, in the precision of ``flat``."""
    p = unpack(flat)
    V1, V2 = _layer(p, 1), _layer(p, 2)
    h1, cache1 = _lstm_forward(_by_step(x), V1)
    h2, cache2 = _lstm_forward(h1, V2)
    last = h2[-1].T
    d1 = last @ p["D1"] + p["c1"]
    out = (d1 @ p["D2"] + p["c2"])[:, 0]
    err = out - y.astype(flat.dtype)
    loss = float(np.mean(err ** 2))
    dout = (2 / len(y)) * err[:, None]
    g = {"D2": d1.T @ dout, "c2": dout.sum(axis=0)}
    dd1 = dout @ p["D2"].T
    g["D1"], g["c1"] = last.T @ dd1, dd1.sum(axis=0)
    dh2 = np.zeros(h2.shape, flat.dtype)
    dh2[-1] = p["D1"] @ dd1.T
    dh1, dV2 = _lstm_backward(dh2, cache2, V2)
    _, dV1 = _lstm_backward(dh1, cache1, V1)
    for k, dV in ((1, dV1), (2, dV2)):
        n = dV.shape[1] // 4
        g[f"U{k}"], g[f"W{k}"], g[f"b{k}"] = dV[:n], dV[n:-1], dV[-1]
    return loss, pack(g)


class Adam:
    """Mini-batch Adam that takes its windows as they come, so it holds no more than one delivery of them."""

    def __init__(self, flat: np.ndarray, batch_size: int = 32, lr: float = 0.001, seed: int = 42,
                 beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-7):
        self.weights = flat.copy()
        self.m, self.v = np.zeros_like(self.weights), np.zeros_like(self.weights)
        self.batch_size, self.lr, self.beta1, self.beta2, self.eps = batch_size, lr, beta1, beta2, eps
        self.draw = np.random.default_rng(seed)
        self.steps, self.rows, self.summed_loss = 0, 0, 0.0

    def train(self, x: np.ndarray, y: np.ndarray) -> None:
        """One pass over ``(x, y)`` in a seeded shuffled order."""
        order = self.draw.permutation(len(y))
        for s in range(0, len(order), self.batch_size):
            idx = order[s:s + self.batch_size]
            # Single precision halves the time; the weights and their moments keep double.
            loss, g = loss_and_grad(self.weights.astype(np.float32), x[idx], y[idx])
            self.steps += 1
            self.m = self.beta1 * self.m + (1 - self.beta1) * g
            self.v = self.beta2 * self.v + (1 - self.beta2) * g * g
            mh, vh = self.m / (1 - self.beta1 ** self.steps), self.v / (1 - self.beta2 ** self.steps)
            self.weights -= self.lr * mh / (np.sqrt(vh) + self.eps)
            self.summed_loss += loss * len(idx)
        self.rows += len(y)
