"""Language of texts by a bidirectional recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.store import small_batches
from strata.llm.text import byte_slices, text_column
from strata.operators.joins import broadcast_if_bounded


@dataclass(frozen=True)
class LanguageRule:
    """units: hidden units per direction; span: bytes read from a fresh state.

    texts: labelled texts learned from per language, the bound on what the
    driver gathers; each contributes at most ``excerpt`` characters from its middle.
    """

    units: int = 8
    span: int = 96
    texts: int = 250
    excerpt: int = 1200
    steps: int = 240
    batch: int = 192
    rate: float = 0.02
    seed: int = 3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class ByteNetwork:
    """Two gated recurrent layers, one per reading direction, and a label at every byte.

    Per direction: ``enter`` (256 x 3H) holds each byte's part in the update
    gate, the reset gate and the new state; ``turn`` (H x 3H) the last state's.
    """

    def __init__(self, languages: Sequence[str], units: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.languages = list(languages)
        self.units = units
        self.weights = {}
        for way in ("forward", "backward"):
            self.weights[f"{way}.enter"] = rng.normal(0, 0.3, (256, 3 * units)).astype(np.float32)
            self.weights[f"{way}.turn"] = rng.normal(0, units**-0.5, (units, 3 * units)).astype(np.float32)
            self.weights[f"{way}.out"] = rng.normal(0, units**-0.5, (units, len(languages))).astype(np.float32)
        self.weights["bias"] = np.zeros(len(languages), dtype=np.float32)

    def read(self, data: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States (time, lane, unit) after each byte of ``data`` (time, lane), in the direction's order."""
        h, enter, turn = self.units, self.weights[f"{way}.enter"], self.weights[f"{way}.turn"]
        states = np.zeros((len(data) + 1, data.shape[1], h), dtype=np.float32)
        for t, chars in enumerate(data):
            last, x = states[t], enter[chars]
            gates = _sigmoid(x[:, : 2 * h] + last @ turn[:, : 2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            recalled = last @ turn[:, 2 * h :]
            new = np.tanh(x[:, 2 * h :] + reset * recalled)
            states[t + 1] = new + update * (last - new)
            if keep is not None:
                keep.append((update, reset, recalled, new))
        return states

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probability of each language at every byte of ``data`` (time, lane)."""
        logits = self.read(data, "forward")[1:] @ self.weights["forward.out"]
        logits += self.read(data[::-1], "backward")[:0:-1] @ self.weights["backward.out"]
        logits += self.weights["bias"]
        logits -= logits.max(axis=2, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=2, keepdims=True)
        return logits

    def gradients(self, data: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy over all bytes, by backpropagation through time."""
        kept: dict[str, list] = {"forward": [], "backward": []}
        ordered = {"forward": data, "backward": data[::-1]}
        states = {way: self.read(ordered[way], way, kept[way]) for way in kept}
        logits = states["forward"][1:] @ self.weights["forward.out"] + states["backward"][:0:-1] @ self.weights["backward.out"]
        logits += self.weights["bias"]
        error = np.exp(logits - logits.max(axis=2, keepdims=True))
        error /= error.sum(axis=2, keepdims=True)
        error[:, np.arange(data.shape[1]), truth] -= 1
        error /= data.size
        out = {"bias": error.sum(axis=(0, 1))}
        h = self.units
        for way in kept:
            error_here = error if way == "forward" else error[::-1]
            turn, weights_out = self.weights[f"{way}.turn"], self.weights[f"{way}.out"]
            out[f"{way}.out"] = np.tensordot(states[way][1:], error_here, axes=((0, 1), (0, 1)))
            enter = np.zeros_like(self.weights[f"{way}.enter"])
            d_turn = np.zeros_like(turn)
            later = np.zeros((data.shape[1], h), dtype=np.float32)
            for t in range(len(data) - 1, -1, -1):
                update, reset, recalled, new = kept[way][t]
                last = states[way][t]
                d_state = later + error_here[t] @ weights_out.T
                d_new = d_state * (1 - update) * (1 - new * new)
                d_update = d_state * (last - new) * update * (1 - update)
                d_reset = d_new * recalled * reset * (1 - reset)
                d_gates = np.concatenate([d_update, d_reset], axis=1)
                d_recalled = d_new * reset
                d_turn[:, : 2 * h] += last.T @ d_gates
                d_turn[:, 2 * h :] += last.T @ d_recalled
                np.add.at(enter, ordered[way][t], np.concatenate([d_gates, d_new], axis=1))
                later = d_state * update + d_gates @ turn[:, : 2 * h].T + d_recalled @ turn[:, 2 * h :].T
            out[f"{way}.enter"], out[f"{way}.turn"] = enter, d_turn
        return out


def train(texts: Sequence[bytes], languages: Sequence[str], rule: LanguageRule) -> ByteNetwork:
    """Fit a network on labelled texts; every language is drawn equally often."""
    names = sorted(set(languages))
    net = ByteNetwork(names, rule.units, rule.seed)
    rng = np.random.default_rng(rule.seed)
    by_name = [[np.frombuffer(t, dtype=np.uint8) for t, own in zip(texts, languages) if own == name and t] for name in names]
    if len(names) < 2 or not all(by_name):
        return net
    first = {k: np.zeros_like(w) for k, w in net.weights.items()}
    second = {k: np.zeros_like(w) for k, w in net.weights.items()}
    for step in range(1, rule.steps + 1):
        truth = rng.integers(len(names), size=rule.batch)
        data = np.full((rule.span, rule.batch), 0x20, dtype=np.uint8)
        for lane, name in enumerate(truth):
            own = by_name[name][rng.integers(len(by_name[name]))]
            at = rng.integers(max(1, len(own) - rule.span + 1))
            part = own[at : at + rule.span]
            data[: len(part), lane] = part
        rate = rule.rate * min(1, 2 * (1 - step / (rule.steps + 1)))
        for k, g in net.gradients(data, truth).items():
            g = np.clip(g, -0.05, 0.05)
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            fixed = first[k] / (1 - 0.9**step), second[k] / (1 - 0.99**step)
            net.weights[k] -= (rate * fixed[0] / (np.sqrt(fixed[1]) + 1e-8)).astype(np.float32)
    return net


def _pooled(net: ByteNetwork, rule: LanguageRule) -> Callable:
    def probabilities(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probability of each language over the bytes of each text."""
        sizes = np.diff(offsets)
        lanes = -(-sizes // rule.span)
        owner = np.repeat(np.arange(len(sizes)), lanes)
        begin = offsets[owner] + rule.span * (np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        left = np.minimum(offsets[owner + 1] - begin, rule.span)
        total = np.zeros((len(sizes), len(net.languages)))
        padded = np.concatenate([data, np.full(rule.span, 0x20, dtype=np.uint8)])
        for at in range(0, len(owner), 2048):
            part = slice(at, at + 2048)
            chars = padded[begin[part] + np.arange(rule.span)[:, None]]
            inside = np.arange(rule.span)[:, None] < left[part]
            chars[~inside] = 0x20
            labels = net.label(chars)
            labels[~inside] = 0
            np.add.at(total, owner[part], labels.sum(axis=0))
        return total / np.maximum(sizes, 1)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [probabilities(data, offsets) for _, data, offsets in byte_slices(text_column(batch, "text"))]
            pooled = np.concatenate(parts) if parts else np.zeros((0, len(net.languages)))
            best = pooled.argmax(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "lettered": batch.column(2),
                    "lang_pred": pa.array([net.languages[i] for i in best], type=pa.string()),
                    "score": pa.array(np.minimum(pooled[np.arange(len(best)), best], 1.0)),
                }
            )

    return run


def predict_language(docs: DataFrame, labelled: DataFrame, rule: LanguageRule = LanguageRule()) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the mean probability over all bytes) of each document.

    Learns from ``text`` and ``lang`` of a bounded, repeatable choice of the
    rows of ``labelled`` (see ``LanguageRule``), then reads every text whole. A
    text that is null or has no letter is ``und`` with score 0, as is every
    text if nothing is labelled. One row per input row; other columns are ignored.
    """
    middle = F.greatest(F.lit(1), F.floor((F.char_length("text") - rule.excerpt) / 2).cast("int"))
    lettered = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("lang", "text", F.xxhash64("text").alias("hash"))
    # Of each language, the texts with the smallest hashes. Hashes are evenly spread, so those below twice the
    # wanted share are enough: only these are moved, cut to an excerpt, and copies of a text count once.
    different = broadcast_if_bounded(lettered.groupBy("lang").agg(F.approx_count_distinct("hash").alias("different")))
    share = (F.col("hash").cast("double") + 2.0**63) / 2.0**64
    likely = lettered.join(different, "lang").where(share * F.col("different") < 2 * rule.texts + 10)
    excerpts = likely.select("lang", "hash", F.substring("text", middle, F.lit(rule.excerpt)).alias("text")).groupBy("lang", "hash")
    known = (
        excerpts.agg(F.min("text").alias("text"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))
        .where(F.col("rank") <= rule.texts)
        .select("lang", "text")
        .toArrow()
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
    )
    if not len(known):
        return texts.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    pairs = sorted(zip(known["lang"].to_pylist(), (t.encode() for t in known["text"].to_pylist())))
    net = train([text for _, text in pairs], [lang for lang, _ in pairs], rule)
    read = small_batches(texts).mapInArrow(_pooled(net, rule), "doc_id long, lettered boolean, lang_pred string, score double")
    return read.select(
        "doc_id",
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
    )
