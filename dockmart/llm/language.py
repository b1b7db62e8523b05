"""Language identification by a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockmart.llm.shared import in_python, slices

#: Bytes that the network reads at a time, in both directions, and the size of its state.
SEGMENT, STATE = 64, 12
#: Segments that are read side by side; their states fit in a core's cache.
LANES = 1024
#: Bound of the training sample: documents of each language, and characters of each document.
TRAIN_DOCS, TRAIN_CHARS = 1500, 512
ROUNDS, BATCH, RATE = 350, 128, 0.02
UNKNOWN = "und"

Weights = dict[str, np.ndarray]


def _gates(x: np.ndarray, h: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Update gate, reset gate, recurrent part of the candidate, and candidate; all piecewise linear."""
    size = h.shape[1]
    recurrent = h @ u
    gate = x[:, :2 * size] + recurrent[:, :2 * size]
    np.clip(gate, 0, 1, out=gate)
    memory = recurrent[:, 2 * size:]
    candidate = gate[:, size:] * memory
    candidate += x[:, 2 * size:]
    np.clip(candidate, -1, 1, out=candidate)
    return gate[:, :size], gate[:, size:], memory, candidate


def initial(languages: int, random: np.random.Generator) -> Weights:
    """Small random weights; gates begin half open."""
    weights = {"out_bias": np.zeros(languages)}
    for side in ("forward", "backward"):
        inputs = random.normal(0, 0.3, (256, 3 * STATE))
        inputs[:, :2 * STATE] += 0.5
        weights |= {f"{side}_in": inputs, f"{side}_state": random.normal(0, 0.3 / np.sqrt(STATE), (STATE, 3 * STATE)),
                    f"{side}_out": random.normal(0, 0.3, (STATE, languages))}
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def _order(side: str, steps: int) -> range:
    return range(steps) if side == "forward" else range(steps - 1, -1, -1)


def labels(weights: Weights, data: np.ndarray) -> np.ndarray:
    """Probabilities of each language at each position: (position, segment, language) for (segment, position) bytes."""
    lanes, steps = data.shape
    scores = np.zeros((steps, lanes, len(weights["out_bias"])), dtype=np.float32) + weights["out_bias"]
    columns = np.ascontiguousarray(data.T)
    for side in ("forward", "backward"):
        h = np.zeros((lanes, STATE), dtype=np.float32)
        for t in _order(side, steps):
            update, _, _, candidate = _gates(weights[f"{side}_in"].take(columns[t], axis=0), h, weights[f"{side}_state"])
            h -= candidate
            h *= update
            h += candidate
            scores[t] += h @ weights[f"{side}_out"]
    return _softmax(scores)


def gradients(weights: Weights, data: np.ndarray, target: np.ndarray) -> tuple[float, Weights]:
    """Loss over all positions and its gradients, by backpropagation through time."""
    lanes, steps = data.shape
    kept, scores = {}, np.zeros((steps, lanes, len(weights["out_bias"])), dtype=np.float32) + weights["out_bias"]
    for side in ("forward", "backward"):
        h = np.zeros((lanes, STATE), dtype=np.float32)
        for t in _order(side, steps):
            gates = _gates(weights[f"{side}_in"][data[:, t]], h, weights[f"{side}_state"])
            update, _, _, candidate = gates
            new = candidate + update * (h - candidate)
            kept[side, t] = (h, new, *gates)
            h = new
            scores[t] += h @ weights[f"{side}_out"]
    chance = _softmax(scores)
    loss = -np.log(chance[:, np.arange(lanes), target] + 1e-9).mean()
    error = chance
    error[:, np.arange(lanes), target] -= 1
    error /= lanes * steps
    slopes = {name: np.zeros_like(value) for name, value in weights.items()}
    slopes["out_bias"] = error.sum(axis=(0, 1))
    for side in ("forward", "backward"):
        back = np.zeros((lanes, STATE), dtype=np.float32)
        state, out = weights[f"{side}_state"], weights[f"{side}_out"]
        inputs = np.zeros((steps, lanes, 3 * STATE))
        for t in reversed(_order(side, steps)):
            h, new, update, reset, memory, candidate = kept[side, t]
            slopes[f"{side}_out"] += new.T @ error[t]
            back = back + error[t] @ out.T
            of_candidate = back * (1 - update) * (np.abs(candidate) < 1)
            of_update = back * (h - candidate) * ((update > 0) & (update < 1))
            of_reset = of_candidate * memory * ((reset > 0) & (reset < 1))
            of_input = np.concatenate([of_update, of_reset, of_candidate], axis=1)
            of_recurrent = np.concatenate([of_update, of_reset, of_candidate * reset], axis=1)
            inputs[t] = of_input
            slopes[f"{side}_state"] += h.T @ of_recurrent
            back = back * update + of_recurrent @ state.T
        place = data.T.reshape(-1)
        slopes[f"{side}_in"] = np.stack([np.bincount(place, column, 256) for column in inputs.reshape(-1, 3 * STATE).T], axis=1)
    return float(loss), slopes


def train(texts: list[bytes], target: list[int], languages: int, seed: int = 7) -> Weights:
    """Train on random segments of the texts, each language equally often, with Adam steps."""
    random = np.random.default_rng(seed)
    weights = initial(languages, random)
    mean, spread = ({name: np.zeros_like(value) for name, value in weights.items()} for _ in range(2))
    by_language = [[text for text, own in zip(texts, target, strict=True) if own == k] for k in range(languages)]
    for step in range(1, ROUNDS + 1):
        goal = random.integers(languages, size=BATCH)
        data = np.full((BATCH, SEGMENT), 32, dtype=np.uint8)
        for row, language in enumerate(goal):
            text = by_language[language][random.integers(len(by_language[language]))]
            at = random.integers(max(1, len(text) - SEGMENT + 1))
            part = np.frombuffer(text[at:at + SEGMENT], dtype=np.uint8)
            data[row, :len(part)] = part
        _, slopes = gradients(weights, data, goal)
        rate = RATE * (1 - (step - 1) / ROUNDS) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for name, slope in slopes.items():
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            spread[name] = 0.99 * spread[name] + 0.01 * slope**2
            weights[name] = (weights[name] - rate * mean[name] / (np.sqrt(spread[name]) + 1e-7)).astype(np.float32)
    return weights


def document_chances(weights: Weights, texts: list[bytes]) -> np.ndarray:
    """For each text the mean of its positions' probabilities; texts may not be empty."""
    lengths = np.array([len(text) for text in texts])
    lanes = -(-lengths // SEGMENT)
    padded = np.frombuffer(b"".join(text.ljust(n * SEGMENT) for text, n in zip(texts, lanes.tolist(), strict=True)), dtype=np.uint8)
    data = padded.reshape(-1, SEGMENT)
    sums = np.concatenate([labels(weights, data[at:at + LANES]).sum(axis=0) for at in range(0, len(data), LANES)])
    sums = np.add.reduceat(sums.astype(np.float64), np.cumsum(lanes) - lanes)
    return sums / sums.sum(axis=1, keepdims=True)


def _predict(batches: Iterator[pa.RecordBatch], weights: Weights | None, languages: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        column = batch.column("text")
        known = pc.fill_null(pc.match_substring_regex(column, r"\pL"), False).to_numpy(zero_copy_only=False)
        names, scores = np.full(len(column), UNKNOWN, dtype=object), np.zeros(len(column))
        rows = np.flatnonzero(known)
        if weights is not None and len(rows):
            texts = [text.encode("utf-8", "replace") for text in column.take(pa.array(rows)).to_pylist()]
            chances = document_chances(weights, texts)
            names[rows] = np.array(languages, dtype=object)[chances.argmax(axis=1)]
            scores[rows] = chances.max(axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                         ["doc_id", "lang_pred", "score"])


def fit_languages(labelled: DataFrame) -> tuple[Weights | None, list[str]]:
    """Train on a bounded sample of ``text`` and ``lang``.

    The sample has about TRAIN_DOCS different texts of each language, chosen by a hash, and of each at
    most TRAIN_CHARS characters from a hashed place. Copies of a text count once. Languages with fewer
    texts give all they have. Without any labelled text there is no network and no language.
    """
    texts = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("text", "lang", F.xxhash64("text").alias("code"))
    counts = dict(texts.select("lang", "code").distinct().groupBy("lang").count().collect())
    if not counts:
        return None, []
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, TRAIN_DOCS / n))))
    chance = F.pmod("code", F.lit(1 << 20)) / (1 << 20)
    place = F.pmod(F.xxhash64("text", F.lit("place")), F.greatest(F.length("text") - TRAIN_CHARS, F.lit(1))) + 1
    sample = texts.where(chance < share[F.col("lang")]).select(
        F.substring(F.col("text"), place.cast("int"), F.lit(TRAIN_CHARS)).alias("text"), "lang", "code").dropDuplicates(
        ["lang", "code"]).select("text", "lang").collect()
    languages = sorted({lang for _, lang in sample})
    if not languages:
        return None, []
    sample.sort()
    weights = train([text.encode("utf-8", "replace") for text, _ in sample], [languages.index(lang) for _, lang in sample], len(languages))
    return weights, languages


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict every document's language from the bytes of its whole text.

    ``labelled`` has ``text`` and ``lang``; ``docs`` has ``doc_id`` and ``text``. The network labels every
    byte from its segment, and a document's ``score`` is the mean probability of ``lang_pred`` over
    all bytes. Texts that are null or have no letter get ``und`` with score 0, and so does every
    text if nothing is labelled. Other columns are ignored; repeated rows are each predicted.
    """
    weights, languages = fit_languages(labelled)
    return in_python(docs.select("doc_id", "text"), partial(_predict, weights=weights, languages=languages),
                     "doc_id long, lang_pred string, score double")
