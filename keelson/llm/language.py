"""Identify the language of documents with a small recurrent network over bytes.

A bidirectional GRU reads windows of bytes and gives every byte a probability
for each language; a document's probabilities are the mean over all its bytes.
The network is trained with numpy by backpropagation through time on a bounded
sample of labelled text, then applied inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 64
_PAD = 256  # fills windows after a text's end; the state passes it unchanged


def _direction(rng: np.random.Generator, hidden: int) -> dict[str, np.ndarray]:
    """Weights of one direction: rows of update gate, reset gate and candidate below each other."""
    return {
        "x": rng.normal(0, 0.3, (3 * hidden, 257)).astype(np.float32),
        "h": (rng.normal(0, 1, (3 * hidden, hidden)) / np.sqrt(hidden)).astype(np.float32),
        "b": np.zeros((hidden, 1), np.float32),
    }


def _run(w: dict[str, np.ndarray], steps: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (step, unit, row) after each step of ``steps`` (step, row); ``keep`` gets what the way back needs.

    Units come before rows so that numpy works along long contiguous rows.
    """
    n = len(w["b"])
    x = w["x"].copy()
    x[:, _PAD] = np.r_[np.full(n, 30), np.zeros(2 * n)]  # the update gate holds the old state
    # sigmoid(v) = tanh(v / 2) / 2 + 1 / 2
    x[: 2 * n] *= 0.5
    own_weights = w["h"].copy()
    own_weights[: 2 * n] *= 0.5
    h = np.zeros((n, steps.shape[1]), np.float32)
    out = np.empty((len(steps), *h.shape), np.float32)
    for t, chars in enumerate(steps):
        given, own = np.take(x, chars, axis=1, mode="clip"), own_weights @ h
        gates = np.tanh(given[: 2 * n] + own[: 2 * n])
        gates *= 0.5
        gates += 0.5
        z, r = gates[:n], gates[n:]
        own_n = own[2 * n :] + w["b"]
        new = np.tanh(given[2 * n :] + r * own_n)
        if keep is not None:
            keep.append((h, z, r, own_n, new))
        h = np.add(new, z * (h - new), out=out[t])
    return out


def _run_back(w: dict, steps: np.ndarray, kept: list, d_out: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of one direction's weights, by backpropagation through time."""
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    d_given = np.empty((len(w["x"]), *steps.shape), np.float32)
    d_h = np.zeros_like(d_out[0])
    for t in range(len(steps) - 1, -1, -1):
        h, z, r, own_n, new = kept[t]
        d_h = d_h + d_out[t]
        d_new = d_h * (1 - z) * (1 - new * new)
        d_z = d_h * (h - new) * z * (1 - z)
        d_r = d_new * own_n * r * (1 - r)
        d_given[:, t] = np.concatenate([d_z, d_r, d_new])
        d_own = np.concatenate([d_z, d_r, d_new * r])
        grad["h"] += d_own @ h.T
        grad["b"] += (d_new * r).sum(axis=1, keepdims=True)
        d_h = d_h * z + w["h"].T @ d_own
    # Sum the input gradients by byte value.
    order = np.argsort(steps, axis=None, kind="stable")
    value = steps.ravel()[order]
    first = np.flatnonzero(np.r_[True, np.diff(value) > 0])
    grad["x"][:, value[first]] = np.add.reduceat(d_given.reshape(len(d_given), -1)[:, order], first, axis=1)
    grad["x"][:, _PAD] = 0
    return grad


@dataclass
class LanguageModel:
    """A trained network; ``languages`` names its outputs."""

    languages: list[str]
    forward: dict[str, np.ndarray]
    backward: dict[str, np.ndarray]
    out: np.ndarray

    def position_probabilities(self, windows: np.ndarray, kept: tuple | None = None) -> np.ndarray:
        """Probabilities (language, position, window) for ``windows`` (window, position) of byte values."""
        steps = np.ascontiguousarray(windows.T, np.intp)
        ahead = _run(self.forward, steps, kept and kept[0])
        behind = _run(self.backward, steps[::-1], kept and kept[1])[::-1]
        n = ahead.shape[1]
        if kept:
            kept[2].append((ahead, behind))
        scores = np.empty((len(self.languages), *steps.shape), np.float32)
        for t in range(len(steps)):
            scores[:, t] = self.out[:, :n] @ ahead[t] + self.out[:, n : 2 * n] @ behind[t]
        scores += self.out[:, 2 * n, None, None]
        scores = np.exp(scores - scores.max(axis=0))
        return scores / scores.sum(axis=0)

    def document_probabilities(self, texts: list[bytes], block: int = 512) -> np.ndarray:
        """Mean probabilities (text, language) over all bytes of non-empty UTF-8 texts."""
        sizes = np.array([len(t) for t in texts])
        counts = -(-sizes // WINDOW)
        total = np.zeros((len(texts), len(self.languages)))
        first = 0
        while first < len(texts):  # some texts at a time, to bound memory
            last = max(first + 1, int(np.searchsorted(np.cumsum(counts[first:]), 16 * block)) + first)
            filled = np.full(counts[first:last].sum() * WINDOW, _PAD, np.int16)
            at = np.cumsum(counts[first:last]) - counts[first:last]
            for text, start in zip(texts[first:last], at * WINDOW, strict=True):
                filled[start : start + len(text)] = np.frombuffer(text, np.uint8)
            windows = filled.reshape(-1, WINDOW)
            sums = np.concatenate([
                (self.position_probabilities(w) * (w.T != _PAD)).sum(axis=1).T
                for w in (windows[i : i + block] for i in range(0, len(windows), block))
            ])
            total[first:last] = np.add.reduceat(sums, at)
            first = last
        return total / sizes[:, None]


def train(texts: list[bytes], labels: list[str], hidden: int = 8, rounds: int = 200, batch: int = 256, seed: int = 7) -> LanguageModel:
    """Fit a network to labelled snippets: each byte's target is its text's language."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    cut = [(t[i : i + WINDOW], label) for t, label in zip(texts, labels, strict=True) for i in range(0, len(t), WINDOW)]
    windows = np.full((len(cut), WINDOW), _PAD, np.int16)
    for row, (piece, _) in zip(windows, cut, strict=True):
        row[: len(piece)] = np.frombuffer(piece, np.uint8)
    target = np.array([languages.index(label) for _, label in cut])
    model = LanguageModel(languages, _direction(rng, hidden), _direction(rng, hidden),
                          rng.normal(0, 0.1, (len(languages), 2 * hidden + 1)).astype(np.float32))
    weights = [*model.forward.values(), *model.backward.values(), model.out]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    by_language = [np.flatnonzero(target == i) for i in range(len(languages))]
    for step in range(1, rounds + 1):
        # As many windows of each language, however rare it is.
        rows = np.concatenate([rng.choice(own, max(1, batch // len(languages))) for own in by_language])
        chosen, steps = windows[rows], np.ascontiguousarray(windows[rows].T)
        kept: tuple = ([], [], [])
        error = model.position_probabilities(chosen, kept)
        error[target[rows], :, np.arange(len(rows))] -= 1
        seen = steps != _PAD
        error = (error * seen / seen.sum()).astype(np.float32)
        ahead, behind = kept[2][0]
        by_step = error.transpose(1, 0, 2)
        d_out = np.concatenate([np.einsum("tlb,tnb->ln", by_step, ahead, optimize=True),
                                np.einsum("tlb,tnb->ln", by_step, behind, optimize=True),
                                error.sum(axis=(1, 2))[:, None]], axis=1)
        grads = [
            *_run_back(model.forward, steps, kept[0], model.out[:, :hidden].T @ by_step).values(),
            *_run_back(model.backward, steps[::-1], kept[1], (model.out[:, hidden : 2 * hidden].T @ by_step)[::-1]).values(),
            d_out,
        ]
        rate = 0.02 * min(1, 2 * (1 - step / (rounds + 1)))
        for w, g, m, s in zip(weights, grads, mean, square, strict=True):  # Adam
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return model


def labelled_snippets(docs: DataFrame, text: str, label: str, per_language: int, length: int = 2 * WINDOW) -> list:
    """At most ``per_language`` snippets (label, snippet) of each language, from anywhere in the texts.

    Rows fall into ``per_language`` bins by hash; each bin gives one snippet.
    """
    order = F.xxhash64(F.lit("snippet"), text)
    start = F.pmod(order, F.greatest(F.length(text) - length, F.lit(0)) + 1) + 1
    return (
        docs.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
        .groupBy(F.col(label).alias("label"), F.pmod(F.xxhash64(text), F.lit(per_language)).alias("bin"))
        .agg(F.min(F.struct(order.alias("order"), F.col(text).substr(start.cast("int"), F.lit(length)).alias("snippet"))).alias("s"))
        .select("label", "s.snippet")
        .orderBy("label", "bin")
        .collect()
    )


def train_on(docs: DataFrame, text: str = "text", label: str = "lang", per_language: int = 1000) -> LanguageModel | None:
    """A network trained on at most ``per_language`` snippets of each language of ``docs``; None without labelled text."""
    rows = labelled_snippets(docs, text, label, per_language)
    return train([r.snippet.encode() for r in rows], [r.label for r in rows]) if rows else None


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``language`` of (lang, score).

    ``lang`` is the likeliest language and ``score`` its mean probability over
    all bytes of the text.  A text that is null or has no letter, and every
    text if there is no model, gets ``und`` and 0.  A column of ``docs``
    already named ``language`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang: string, score: double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            out = pd.DataFrame({"lang": "und", "score": 0.0}, index=texts.index)
            known = texts.notna() & (texts.str.len() > 0)
            if model and known.any():
                p = model.document_probabilities(texts[known].tolist())
                out.loc[known, "lang"] = np.array(model.languages, object)[p.argmax(axis=1)]
                out.loc[known, "score"] = p.max(axis=1).clip(0, 1)
            yield out

    with_letters = F.when(F.col(text).rlike(r"\p{L}"), F.col(text).cast("binary"))
    return docs.withColumn("language", predict(with_letters))
