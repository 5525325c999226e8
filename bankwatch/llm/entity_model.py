"""A linear-chain conditional random field over word shapes, in numpy."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

_RUNS = re.compile(r"(.)\1{3,}")


def shape(word: str) -> str:
    """Letters become ``a`` or ``A``, digits ``9``; runs longer than three are written as three."""
    kinds = "".join("9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in word)
    return _RUNS.sub(r"\1\1\1", kinds)


def word_features(words: list[str], i: int) -> list[str]:
    """What the model sees of a word: shapes around it, its make-up and, for short words, itself."""
    word = words[i]
    digits, letters = sum(map(str.isdigit, word)), sum(map(str.isalpha, word))
    around = [shape(words[j]) if 0 <= j < len(words) else "" for j in (i - 1, i, i + 1)]
    return ["any", f"shape={around[1]}", f"before={_coarse(around[0])}", f"after={_coarse(around[2])}",
            f"pair={_coarse(around[0])}/{_coarse(around[1])}/{_coarse(around[2])}",
            f"digits={min(digits, 20)}", f"mixed={min(digits, 6)}/{min(letters, 6)}", f"first={_coarse(around[1][:1])}",
            f"marks={''.join(sorted(set(re.sub(r'[a-zA-Z0-9]', '', around[1]))))}", f"length={min(len(word), 24) // 3}"]


def _coarse(shape_: str) -> str:
    """Shapes of plain words all count as the same."""
    return "w" if shape_ and not re.search(r"[0-9@=_+]", shape_) else shape_


@dataclass
class ChainModel:
    """Weights of features by label, of label pairs, and the index of each known feature."""

    features: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), self.emission.shape[1]))
        for i in range(len(words)):
            known = [k for f in word_features(words, i) if (k := self.features.get(f)) is not None]
            out[i] = self.emission[known].sum(axis=0)
        return out

    def decode(self, sentences: list[list[str]]) -> list[np.ndarray]:
        """The best labels of each sentence, by Viterbi over all sentences at once."""
        if not sentences:
            return []
        lengths = np.array([len(s) for s in sentences])
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        scores = [self.scores(sentences[i]) for i in order]
        best, back = np.stack([s[0] for s in scores]), []
        for step in range(1, lengths[0]):
            n = int((lengths > step).sum())
            paths = best[:n, :, None] + self.transition
            back.append(paths.argmax(axis=1))
            best[:n] = paths.max(axis=1) + np.stack([s[step] for s in scores[:n]])
        out: list[np.ndarray] = [np.empty(0)] * len(sentences)
        for row, place in enumerate(order):
            labels = np.empty(lengths[row], dtype=np.int64)
            labels[-1] = best[row].argmax()
            for step in range(lengths[row] - 2, -1, -1):
                labels[step] = back[step][row, labels[step + 1]]
            out[place] = labels
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train(sentences: list[list[str]], labels: list[list[int]], n_labels: int, steps: int = 60, rate: float = 0.2,
          decay: float = 1e-3) -> ChainModel:
    """Maximize the labels' conditional likelihood by gradient steps scaled per weight.

    Sentences are padded to one length, so that forward and backward passes run over all at once.
    """
    index: dict[str, int] = {}
    rows = [[[index.setdefault(f, len(index)) for f in word_features(s, i)] for i in range(len(s))] for s in sentences]
    n, length, width = len(sentences), max(map(len, sentences)), len(rows[0][0])
    ids, gold, there = np.zeros((n, length, width), np.int64), np.zeros((n, length), np.int64), np.zeros((n, length), bool)
    for i, row in enumerate(rows):
        ids[i, : len(row)], gold[i, : len(row)], there[i, : len(row)] = row, labels[i], True
    emission, transition = np.zeros((len(index), n_labels)), np.zeros((n_labels, n_labels))
    squares = [np.full_like(emission, 1e-3), np.full_like(transition, 1e-3)]
    one = np.eye(n_labels)
    pairs = there[:, 1:]
    for _ in range(steps):
        score = emission[ids].sum(axis=2)
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, length):
            reached = _log_sum(forward[:, t - 1, :, None] + transition, 1) + score[:, t]
            forward[:, t] = np.where(there[:, t, None], reached, forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            reached = _log_sum(transition + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(there[:, t + 1, None], reached, 0)
        total = _log_sum(forward[:, -1], 1)[:, None, None]
        wrong = (np.exp(forward + backward - total) - one[gold]) * there[:, :, None]
        both = np.exp(forward[:, :-1, :, None] + transition + (score + backward)[:, 1:, None, :] - total[..., None])
        seen = one[gold[:, :-1], :, None] * one[gold[:, 1:]][:, :, None, :]
        slopes = [np.zeros_like(emission), ((both - seen) * pairs[:, :, None, None]).sum(axis=(0, 1))]
        for label in range(n_labels):
            slopes[0][:, label] = np.bincount(ids.ravel(), np.repeat(wrong[:, :, label], width), len(index))
        for weight, step, square in zip((emission, transition), slopes, squares):
            step += decay * n * weight
            square += step**2
            weight -= rate * step / np.sqrt(square)
    return ChainModel(index, emission, transition)
