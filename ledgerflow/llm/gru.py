"""A small recurrent language model in numpy.

One gated recurrent layer reads a text word by word. The next word's probability is that
of its class times that of the word within the class, so a step looks at 32 + 32 outputs
instead of 1024. Texts are laid end to end in lanes that run side by side; a lane's state
is carried from window to window and cleared where a new text starts.

Arrays of a window have their lanes or words last, so numpy works on long runs of numbers.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 32
CLASSES, PER_CLASS = 32, 32
WORDS = CLASSES * PER_CLASS
# Ids that every vocabulary has: the end of a text, and any word outside the vocabulary.
END, OTHER = 0, 1
WINDOW = 32
MOST_LANES = 512
# Lanes that learn side by side at most, and the steps that a pass should have before it uses more lanes.
LEARNING_LANES = 128
STEPS = 100


def start(counts: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """Weights that give each word its frequency in ``counts``, before any training."""
    draw = np.random.default_rng(seed)
    share = (counts + 0.1).reshape(CLASSES, PER_CLASS)
    made = {
        "words": draw.normal(0, 0.1, (WORDS, 3 * HIDDEN)),
        "state": draw.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)),
        "class": np.zeros((HIDDEN, CLASSES)),
        "class_bias": np.log(share.sum(axis=1)),
        "word": np.zeros((CLASSES, HIDDEN, PER_CLASS)),
        "word_bias": np.log(share),
    }
    return {k: v.astype(np.float32) for k, v in made.items()}


def lanes(texts: list[np.ndarray], most: int = MOST_LANES) -> tuple[np.ndarray, np.ndarray]:
    """(ids, owner), both steps x lanes: the words to predict and the text they belong to.

    Longer texts are placed first, each in the lane that is free earliest. Unused places
    have owner -1.
    """
    sizes = np.array([len(t) for t in texts])
    count = int(np.clip(sizes.sum() // max(sizes.max(), 1), 1, most))
    free, placed = [(0, lane) for lane in range(count)], []
    for i in np.argsort(-sizes, kind="stable"):
        at, lane = heapq.heappop(free)
        placed.append((i, at, lane))
        heapq.heappush(free, (at + sizes[i], lane))
    ids = np.zeros((max(at for at, _ in free), count), dtype=np.int16)
    owner = np.full(ids.shape, -1, dtype=np.int32)
    for i, at, lane in placed:
        ids[at : at + sizes[i], lane] = texts[i]
        owner[at : at + sizes[i], lane] = i
    return ids, owner


def _steps(model: dict, read: np.ndarray, fresh: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States before each prediction of a window (steps x hidden x lanes), and what the way
    back needs: the state before each step, the new state and what came from the old one; both gates."""
    steps, count = read.shape
    states, kept = np.empty((steps, HIDDEN, count), dtype=np.float32), np.empty((3, steps, HIDDEN, count), dtype=np.float32)
    gates = np.empty((steps, 2 * HIDDEN, count), dtype=np.float32)
    # The gates' logistic function is a hyperbolic tangent of half its argument.
    half = np.repeat(np.array([0.5, 0.5, 1], np.float32), HIDDEN)
    words, weights, goes_on = model["words"] * half, np.ascontiguousarray((model["state"] * half).T), (~fresh).astype(np.float32)
    h = h.T
    for t in range(steps):
        before, new, inner = kept[:, t]
        np.multiply(h, goes_on[t], out=before)
        given, both = np.ascontiguousarray(words[read[t]].T), weights @ before
        inner[:] = both[2 * HIDDEN :]
        gate = np.add(given[: 2 * HIDDEN], both[: 2 * HIDDEN], out=gates[t])
        np.tanh(gate, out=gate)
        gate *= 0.5
        gate += 0.5
        np.multiply(gate[HIDDEN:], inner, out=new)
        new += given[2 * HIDDEN :]
        np.tanh(new, out=new)
        h = np.subtract(before, new, out=states[t])
        h *= gate[:HIDDEN]
        h += new
    return states, kept, gates


def _softmax(x: np.ndarray, goal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probabilities in each column of ``x``, which they replace, and the logarithm of the one at ``goal``."""
    x -= x.max(axis=0)
    logs = x[goal, np.arange(len(goal))]
    np.exp(x, out=x)
    sums = x.sum(axis=0)
    x /= sums
    return x, logs - np.log(sums)


def _predict(model: dict, states: np.ndarray, goal: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]], np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of the classes and of the words in the goal's class, for ``states``
    (hidden x words) in order of the goal's class, with the part that each class has, and the
    logarithm of the goal's probability."""
    classes, places = np.divmod(goal, PER_CLASS)
    ends = np.searchsorted(classes, np.arange(CLASSES + 1))
    parts = [(c, slice(ends[c], ends[c + 1])) for c in np.flatnonzero(np.diff(ends))]
    by_class, logs = _softmax(model["class"].T @ states + model["class_bias"][:, None], classes)
    by_word = np.empty((PER_CLASS, len(goal)), dtype=by_class.dtype)
    for c, own in parts:
        np.add(model["word"][c].T @ states[:, own], model["word_bias"][c][:, None], out=by_word[:, own])
    by_word, within = _softmax(by_word, places)
    return by_class, parts, by_word, places, logs + within


def _in_order(states: np.ndarray, goal: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of a window that are in use, by class of the goal, with their states and goals."""
    at = np.flatnonzero(used)
    at = at[np.argsort(goal.ravel()[at] // PER_CLASS, kind="stable")]
    rows = states.transpose(0, 2, 1).reshape(-1, HIDDEN)
    return at, np.ascontiguousarray(rows[at].T), goal.ravel()[at]


def _windows(ids: np.ndarray, owner: np.ndarray):
    """(read, fresh, ids, owner) window by window; a text's first word follows an END."""
    before = np.vstack([np.full((1, owner.shape[1]), -2, owner.dtype), owner[:-1]])
    fresh = before != owner
    read = np.where(fresh, END, np.vstack([ids[:1], ids[:-1]]))
    for t in range(0, len(ids), WINDOW):
        part = slice(t, t + WINDOW)
        yield read[part], fresh[part], ids[part], owner[part]


def score(model: dict[str, np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """The natural log-probability of each text, given as word ids that close with END."""
    total = np.zeros(len(texts))
    if not texts:
        return total
    ids, owner = lanes(texts)
    h = np.zeros((ids.shape[1], HIDDEN), dtype=np.float32)
    for read, fresh, goal, whose in _windows(ids, owner):
        states = _steps(model, read, fresh, h)[0]
        h = states[-1].T
        at, states, goal = _in_order(states, goal, whose >= 0)
        total += np.bincount(whose.ravel()[at], weights=_predict(model, states, goal)[-1], minlength=len(texts))
    return total


def _gradients(model: dict, read, fresh, goal, used, h) -> tuple[dict[str, np.ndarray], np.ndarray]:
    states, (before, new, inner), gates = _steps(model, read, fresh, h)
    keep, use = gates[:, :HIDDEN], gates[:, HIDDEN:]
    grads = {k: np.zeros_like(v) for k, v in model.items()}
    at, flat, goal = _in_order(states, goal, used)
    by_class, parts, by_word, places, _ = _predict(model, flat, goal)
    rows = np.arange(len(goal))
    by_class[goal // PER_CLASS, rows] -= 1
    by_word[places, rows] -= 1
    grads["class"], grads["class_bias"] = flat @ by_class.T, by_class.sum(axis=1)
    towards = model["class"] @ by_class
    for c, own in parts:
        grads["word"][c], grads["word_bias"][c] = flat[:, own] @ by_word[:, own].T, by_word[:, own].sum(axis=1)
        towards[:, own] += model["word"][c] @ by_word[:, own]
    back = np.zeros((read.size, HIDDEN), dtype=np.float32)
    back[at] = towards.T
    back = np.ascontiguousarray(back.reshape(*read.shape, HIDDEN).transpose(0, 2, 1))
    # How much each gate's input and the new state's move with the state after the step.
    by_new = (1 - keep) * (1 - new * new)
    slopes = np.concatenate([(before - new) * keep * (1 - keep), by_new * inner * use * (1 - use), by_new * use], axis=1)
    inside, later, goes_on = slopes.reshape(len(read), 3, HIDDEN, -1), np.zeros_like(back[0]), (~fresh).astype(np.float32)
    for t in range(len(read) - 1, -1, -1):
        d = back[t]
        d += later
        inside[t] *= d
        later = model["state"] @ slopes[t]
        later += d * keep[t]
        later *= goes_on[t]
    grads["state"] = (before @ slopes.transpose(0, 2, 1)).sum(axis=0)
    outside, words = (*slopes[:, : 2 * HIDDEN].swapaxes(0, 1), *(by_new * back).swapaxes(0, 1)), read.ravel().astype(np.intp)
    grads["words"][:] = np.array([np.bincount(words, part.ravel(), WORDS) for part in outside]).T
    return {k: g / max(len(goal), 1) for k, g in grads.items()}, states[-1].T


def train(model: dict[str, np.ndarray], texts: list[np.ndarray], rate: float = 0.02) -> dict[str, np.ndarray]:
    """``model`` after one pass over ``texts``: backpropagation through each window, with Adam steps."""
    if not texts:
        return model
    model = dict(model)
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    # Few texts are laid out in fewer lanes, so that there still are steps to learn from.
    ids, owner = lanes(texts, int(np.clip(sum(map(len, texts)) // (STEPS * WINDOW), 8, LEARNING_LANES)))
    h = np.zeros((ids.shape[1], HIDDEN), dtype=np.float32)
    for step, (read, fresh, goal, whose) in enumerate(_windows(ids, owner), 1):
        grads, h = _gradients(model, read, fresh, goal, whose >= 0, h)
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            model[k] = model[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return model
