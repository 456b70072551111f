"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Characters are reduced to classes. A forward and a backward LSTM read a window of
them, a linear layer scores the tags of each character, and a conditional random
field adds a score for each pair of neighbouring tags. ``train`` maximises the
likelihood of labelled windows with Adam; ``decode`` gives the best tags of each
window. All functions work on whole batches, time step by time step.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]

# Characters with a class of their own, letters in both cases; then digits, lower, upper and other letters, the rest.
MARKS = "@.-+()[]{} \n\t,:;/_\"'atdo"
PADDING, DIGIT, LOWER, UPPER, LETTER, REST = range(len(MARKS) + 1, len(MARKS) + 7)
N_CLASSES = REST + 1


def char_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    table = np.full(129, REST, dtype=np.uint8)
    table[48:58], table[97:123], table[65:91], table[128] = DIGIT, LOWER, UPPER, LETTER
    for k, mark in enumerate(MARKS):
        table[[ord(mark), ord(mark.upper())]] = k
    return table[np.minimum(codes, 128)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_parameters(n_tags: int, hidden: int, rng: np.random.Generator) -> Parameters:
    p = {"out": rng.normal(0, 0.1, (2 * hidden, n_tags)), "bias": np.zeros(n_tags), "moves": np.zeros((n_tags, n_tags))}
    for way in ("ahead", "back"):
        p[f"{way}_in"] = rng.normal(0, 0.3, (N_CLASSES, 4 * hidden))
        p[f"{way}_in"][:, hidden : 2 * hidden] += 0.5  # remember at first
        p[f"{way}_state"] = rng.normal(0, hidden**-0.5, (hidden, 4 * hidden))
    return {k: v.astype(np.float32) for k, v in p.items()}


def run_lstm(chars: np.ndarray, p: Parameters, way: str, trace: list | None = None) -> np.ndarray:
    """Hidden states for ``chars`` (windows by time); gates are input, forget, output, new."""
    n, steps = chars.shape
    size = p[f"{way}_state"].shape[0]
    h, c = np.zeros((2, n, size), dtype=np.float32)
    states = np.empty((n, steps, size), dtype=np.float32)
    for t in range(steps) if way == "ahead" else reversed(range(steps)):
        z = p[f"{way}_in"][chars[:, t]] + h @ p[f"{way}_state"]
        gates, new = sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        i, f, o = np.split(gates, 3, axis=1)
        before, held = c, h
        c = f * c + i * new
        out = np.tanh(c)
        h = o * out
        states[:, t] = h
        if trace is not None:
            trace.append((t, i, f, o, new, before, held, out))
    return states


def lstm_gradient(chars: np.ndarray, p: Parameters, way: str, trace: list, d_states: np.ndarray) -> Parameters:
    d_in, d_state = np.zeros_like(p[f"{way}_in"]), np.zeros_like(p[f"{way}_state"])
    dh, dc = np.zeros((2, len(chars), p[f"{way}_state"].shape[0]), dtype=np.float32)
    for t, i, f, o, new, before, held, out in reversed(trace):
        dh = dh + d_states[:, t]
        dc = dc + dh * o * (1 - out**2)
        dz = np.concatenate(
            [dc * new * i * (1 - i), dc * before * f * (1 - f), dh * out * o * (1 - o), dc * i * (1 - new**2)], axis=1
        )
        np.add.at(d_in, chars[:, t], dz)
        d_state += held.T @ dz
        dh, dc = dz @ p[f"{way}_state"].T, dc * f
    return {f"{way}_in": d_in, f"{way}_state": d_state}


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def crf_gradient(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log-likelihood of ``tags`` and its gradients by scores and moves."""
    n, steps, n_tags = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, steps):
        ahead[:, t] = log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        back[:, -t - 1] = log_sum(moves + (scores[:, -t] + back[:, -t])[:, None, :], 2)
    total = log_sum(ahead[:, -1], 1)
    d_scores = np.exp(ahead + back - total[:, None, None])
    d_moves = np.zeros_like(moves)
    for t in range(1, steps):
        both = ahead[:, t - 1, :, None] + moves + (scores[:, t] + back[:, t])[:, None, :]
        d_moves += np.exp(both - total[:, None, None]).sum(axis=0)
    w, t = np.indices(tags.shape)
    path = scores[w, t, tags].sum() + moves[tags[:, :-1], tags[:, 1:]].sum()
    d_scores[w, t, tags] -= 1
    np.add.at(d_moves, (tags[:, :-1], tags[:, 1:]), -1)
    return float(total.sum() - path) / n, d_scores / n, d_moves / n


def loss_and_gradient(chars: np.ndarray, tags: np.ndarray, p: Parameters) -> tuple[float, Parameters]:
    traces = {"ahead": [], "back": []}
    states = np.concatenate([run_lstm(chars, p, way, trace) for way, trace in traces.items()], axis=2)
    loss, d_scores, d_moves = crf_gradient(states @ p["out"] + p["bias"], p["moves"], tags)
    flat = d_scores.reshape(-1, d_scores.shape[2])
    grad = {"out": states.reshape(len(flat), -1).T @ flat, "bias": flat.sum(axis=0), "moves": d_moves}
    d_states = np.split(d_scores @ p["out"].T, 2, axis=2)
    for (way, trace), d in zip(traces.items(), d_states):
        grad |= lstm_gradient(chars, p, way, trace, d)
    return loss, grad


def train(
    chars: np.ndarray, tags: np.ndarray, n_tags: int, hidden: int = 12, steps: int = 700, batch: int = 64,
    rate: float = 0.02, seed: int = 1,
) -> Parameters:
    """Parameters fitted to labelled windows (``chars`` and ``tags``, windows by time)."""
    rng = np.random.default_rng(seed)
    p = new_parameters(n_tags, hidden, rng)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(chars) else 0):
        rows = rng.integers(0, len(chars), batch)
        _, grad = loss_and_gradient(chars[rows], tags[rows], p)
        norm = np.sqrt(sum(float((g**2).sum()) for g in grad.values()))
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grad.items():
            g = g * min(1.0, 5 / (norm + 1e-9))
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            p[k] -= pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return p


def read_both_ways(chars: np.ndarray, p: Parameters) -> np.ndarray:
    """The hidden states of ``run_lstm`` in both directions, by time, without a trace.

    Each gate has an array of its own, so that every operation runs over adjacent numbers.
    All four share one tanh: the weights of the first three are halved, as a sigmoid is a
    tanh of half its argument.
    """
    size = p["ahead_state"].shape[0]
    half = np.array([0.5, 0.5, 0.5, 1], dtype=np.float32)[:, None, None]
    n, steps = chars.shape
    by_time = np.ascontiguousarray(chars.T).astype(np.intp)
    states = np.empty((2, steps, n, size), dtype=np.float32)
    for way, out in zip(("ahead", "back"), states):
        given, kept = (p[f"{way}_{part}"].reshape(-1, 4, size).transpose(1, 0, 2) * half for part in ("in", "state"))
        rows, first = given.reshape(-1, size), np.arange(4)[:, None] * given.shape[1]
        h, c = np.zeros((2, n, size), dtype=np.float32)
        z, added = np.empty((2, 4, n, size), dtype=np.float32)
        for t in range(steps) if way == "ahead" else reversed(range(steps)):
            np.matmul(h, kept, out=z)
            # Without a mode that can't fail, numpy would fill a copy first.
            z += np.take(rows, by_time[t] + first, axis=0, out=added, mode="clip")
            np.tanh(z, out=z)
            gates = z[:3]
            gates *= 0.5
            gates += 0.5
            i, f, o, new = z
            c *= f
            i *= new
            c += i
            np.tanh(c, out=h)
            h *= o
            out[t] = h
    return states


def decode(chars: np.ndarray, p: Parameters) -> np.ndarray:
    """The most likely tags of each window (Viterbi)."""
    ahead, back = read_both_ways(chars, p).transpose(0, 1, 3, 2)
    size, moves = ahead.shape[1], p["moves"][:, :, None]
    best = p["out"][:size].T @ ahead
    best += p["out"][size:].T @ back
    best += p["bias"][:, None]
    steps, _, n = best.shape
    for t in range(1, steps):
        best[t] += (best[t - 1][:, None] + moves).max(axis=0)
    last = best[-1].argmax(axis=0)
    # Where tag 0 comes last and is always best reached from itself, it is the tag of the whole window.
    stays = best[:-1, 0] + moves[0, 0] >= (best[:-1, 1:] + moves[1:, 0]).max(axis=1, initial=-np.inf)
    marked = np.flatnonzero((last > 0) | ~stays.all(axis=0))
    tags = np.zeros((n, steps), dtype=np.uint8)
    if len(marked):
        best, tag = best[:, :, marked], last[marked]
        tags[marked, -1] = tag
        for t in range(steps - 1, 0, -1):
            tag = (best[t - 1] + moves[:, tag, 0]).argmax(axis=0)
            tags[marked, t - 1] = tag
    return tags
