"""Toxicity of whole texts with a subsequence string-kernel support vector machine.

The kernel compares two words by the letter sequences they share, gaps allowed at a cost, so an insult
with inserted or left-out characters, or a new ending, stays close to the one that was learnt. Single
letters in a row are read as one word. A long word, such as a phrase without spaces, counts as the
most telling word hidden in it. Labels belong to texts, which are bags of words: in a toxic text only the words that betray it are positive, which the training finds by turns with the
classifier; in a clean text all are negative. The kernel is approximated from landmark words
(Nystroem), and since the classifier is then linear in the subsequences of the landmarks, it folds into
one table of weights: a word's score is a sum of looked-up weights.
"""

from __future__ import annotations

import itertools
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_TEXTS = 5_000
LANDMARKS = 300
NEGATIVES = 20_000
TURNS = 4
MORE_OFTEN = 4
OFTEN = 5

SLOTS = 1 << 20
LETTERS = 20
GAP_COST = 0.7
HIDDEN_LETTERS = range(5, LETTERS - 1)  # shorter words would have subsequences that touch both edges
GLUED = 1_000
PIECE_LETTERS = 100_000
# Offsets of the second to fourth letter of a subsequence, the whole spanning up to six letters.
OFFSETS = [(a, b, c) for a in range(1, 3) for b in range(a + 1, a + 3) for c in range(b + 1, b + 3) if c <= 5]

_OTHER = re.compile(r"[\W_]+")


def words(text: str) -> list[str]:
    """The words of a text in lower case, without marks inside; letters that stand alone are joined."""
    out, alone = [], ""
    for w in text.lower().split():
        if not w.isalnum():
            w = _OTHER.sub("", w)
        if len(w) == 1:
            alone += w
            continue
        if alone:
            if len(alone) > 3:
                out.append(alone)
            alone = ""
        if len(w) > 2:
            out.append(w)
    return [*out, alone] if len(alone) > 3 else out


def parts(word: str) -> list[str]:
    """The word, or overlapping parts of one too long for ``subsequences``."""
    size = LETTERS - 2
    return [word] if len(word) <= size else [word[i : i + size] for i in [*range(0, len(word) - size, size // 2), len(word) - size]]


def _slots(w: np.ndarray, x: np.ndarray, y: np.ndarray, z: np.ndarray) -> np.ndarray:
    h = ((w * np.uint32(0x9E3779B1) + x) * np.uint32(0x85EBCA6B) + y) * np.uint32(0xC2B2AE35) + z
    h = (h ^ (h >> 15)) * np.uint32(0x2C1B3C6D)
    return 1 + (h >> 12) % (SLOTS - 1)


def subsequences(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The subsequences of four letters of each word, as slots of the weight table, and their weights,
    scaled so that each word is a vector of length 1. Word edges count as letters. No word may be longer
    than LETTERS - 2."""
    width = LETTERS + max(c for _, _, c in OFFSETS)
    marked = [f"\x02{w}\x03" for w in batch]
    codes = np.zeros((len(batch), width), np.uint32)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    codes[np.arange(width) < lengths[:, None]] = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
    slots, weights = [], []
    for a, b, c in OFFSETS:
        w, x, y, z = (codes[:, i : i + LETTERS] for i in (0, a, b, c))
        slots.append(np.where(z > 0, _slots(w, x, y, z), 0))
        weights.append(np.where(z > 0, GAP_COST ** (c - 3), 0))
    slots, weights = np.concatenate(slots, axis=1), np.concatenate(weights, axis=1).astype(np.float32)
    return slots, weights / np.maximum(np.sqrt((weights**2).sum(axis=1, keepdims=True)), 1e-9)


def hidden_word(word: str, table: np.ndarray) -> tuple[float, str]:
    """The highest score that any stretch of a long word would have as a word of its own, and that
    stretch. Sums of weights over all letters so far give the inside of every stretch at once."""
    letters = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32)
    edges = np.array([2, 3], np.uint32)
    longest, best = HIDDEN_LETTERS[-1], (-np.inf, 0, 0)
    for at in range(0, len(letters) - longest + 1, PIECE_LETTERS):
        x = letters[at : at + PIECE_LETTERS + longest]
        left, right, inside = np.zeros(len(x) + 1), np.zeros(len(x) + 1), []
        for a, b, c in OFFSETS:
            n, cost = len(x) - c, GAP_COST ** (c - 3)
            inside.append((c, np.concatenate([[0.0], np.cumsum(table[_slots(x[:n], x[a : a + n], x[b : b + n], x[c:])] * cost, dtype=float)])))
            left[: n + 1] += table[_slots(edges[:1], x[a - 1 : a + n], x[b - 1 : b + n], x[c - 1 :])] * cost
            right[c:] += table[_slots(x[: n + 1], x[a : a + n + 1], x[b : b + n + 1], edges[1:])] * cost
        for size in HIDDEN_LETTERS:
            n = len(x) - size + 1
            total = left[:n] + right[size:] + sum(s[size - c : size - c + n] - s[:n] for c, s in inside)
            i = int(total.argmax())
            norm = np.sqrt(sum((size + 2 - c) * GAP_COST ** (2 * (c - 3)) for c, _ in inside))
            best = max(best, (float(total[i] / norm), at + i, size))
    score, start, size = best
    return score, word[start : start + size]


def word_scores(batch: list[str], table: np.ndarray, doubt: float = 0.0) -> np.ndarray:
    """The score of each word; for a long one that of its hidden word, less ``doubt``."""
    out = np.zeros(len(batch), np.float32)
    long = np.fromiter((len(w) > LETTERS - 2 for w in batch), bool, len(batch))
    for i in np.flatnonzero(long):
        out[i] = hidden_word(batch[i], table)[0] - doubt
    short = np.flatnonzero(~long)
    for at in range(0, len(short), 2000):
        some = short[at : at + 2000]
        slots, weights = subsequences([batch[i] for i in some])
        out[some] = (table[slots] * weights).sum(axis=1)
    return out


def evidence(scores: np.ndarray) -> list[float]:
    """What the scores of a text's words say about the text, whatever its length."""
    top = np.sort(scores)[::-1][:5] if len(scores) else np.zeros(1)
    hits = np.maximum(scores + 0.5, 0)
    return [float(top[0]), float(top.mean()), float(hits.sum() / (len(scores) + 20) * 20), float(np.log1p(hits.sum())), float(np.log1p(len(scores))), 1.0]


@dataclass
class Model:
    table: np.ndarray
    bias: float
    doubt: float  # a high but usual score of what seems hidden in clean words without spaces
    weights: np.ndarray

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.weights, -30, 30)))


def _svm(slots: np.ndarray, weights: np.ndarray, y: np.ndarray, basis: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear SVM with squared hinge loss on words in the landmarks' space, by Newton steps."""
    x = np.zeros((len(y), basis.shape[1] + 1), np.float32)
    x[:, -1] = 1
    for f in range(slots.shape[1]):
        row = at[slots[:, f]]
        some = row >= 0
        x[some, :-1] += weights[some, f, None] * basis[row[some]]
    cost = np.where(y > 0, len(y) / (2 * max(1, (y > 0).sum())), len(y) / (2 * max(1, (y < 0).sum())))
    w, ridge = np.zeros(x.shape[1]), 1e-4 * len(y)
    for _ in range(20):
        miss = 1 - y * (x @ w)
        a = miss > 0
        step = np.linalg.solve((x[a].T * cost[a]) @ x[a] + ridge * np.eye(len(w)), ridge * w - x[a].T @ (cost[a] * y[a] * miss[a]))
        w = w - step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(len(w)), x.T @ (p - y) + 1e-2 * w)
    return w


def misspelt(word: str, draw: np.random.Generator) -> list[str]:
    """The word with a foreign letter put in, and with a letter left out."""
    i, j = draw.integers(1, len(word), 2)
    return [parts(word[:i] + chr(97 + draw.integers(26)) + word[i:])[0], word[:j] + word[j + 1 :]]


def train(texts: list[str], toxic: list[int], seed: int = 0) -> Model:
    """Fit a model on labelled texts. With only one label it always answers with that label."""
    return learn([Counter(words(t)) for t in texts], toxic, seed)


def learn(bags: list[dict[str, int]], toxic: list[int], seed: int = 0) -> Model:
    """``train`` on texts given as the counts of their words."""
    y = np.array(toxic, int)
    if not len(y) or y.min() == y.max():
        return Model(np.zeros(SLOTS, np.float32), 0.0, 0.0, np.array([0, 0, 0, 0, 0, 5.0 if len(y) and y[0] else -5.0]))
    draw = np.random.default_rng(seed)
    fit = draw.random(len(y)) < 0.7  # the others settle what scores mean for a text
    for label in (0, 1):
        if not fit[y == label].any():
            fit[y == label] = True
    seen = {label: Counter(p for i in np.flatnonzero(fit & (y == label)) for p in {p for w in bags[i] for p in parts(w)}) for label in (0, 1)}
    share = {label: 1 / max(1, (fit & (y == label)).sum()) for label in (0, 1)}
    ranked = sorted(seen[1], key=lambda w: (3 * seen[0][w] * share[0] - seen[1][w] * share[1], w))
    # Labels may be wrong and clean texts may quote, so a word may betray toxic texts though some clean
    # ones have it, if it is often seen and much more frequent in toxic ones.
    telling = {w: n for w, n in seen[1].items() if not seen[0][w] or (n >= OFTEN and n * share[1] > MORE_OFTEN * seen[0][w] * share[0])}
    clean = sorted(seen[0].keys() - telling.keys())
    some = [clean[i] for i in draw.permutation(len(clean))[:NEGATIVES]]
    landmarks = list(dict.fromkeys([*ranked[: LANDMARKS * 3 // 4], *some[: LANDMARKS // 4]]))
    slots, weights = subsequences(landmarks)
    used = np.unique(slots[slots > 0])
    at = np.full(SLOTS, -1)
    at[used] = np.arange(len(used))
    phi = np.zeros((len(used), len(landmarks)), np.float32)
    for j in range(len(landmarks)):
        np.add.at(phi[:, j], at[slots[j][slots[j] > 0]], weights[j][slots[j] > 0])
    values, vectors = np.linalg.eigh((phi.T @ phi).astype(float))
    keep = values > 1e-3 * values.max()
    basis = (phi @ (vectors[:, keep] / np.sqrt(values[keep]))).astype(np.float32)
    positive, table, bias = [w for w in ranked[: LANDMARKS // 2] if w in telling] or ranked[:5], np.zeros(SLOTS, np.float32), 0.0
    for _ in range(TURNS):
        bad = [*positive, *(v for w in positive for v in misspelt(w, draw))]
        slots, weights = subsequences([*bad, *some])
        w, bias = _svm(slots, weights, np.where(np.arange(len(slots)) < len(bad), 1, -1), basis, at)
        table[used] = basis @ w
        # Of each toxic text the words on the positive side betray it; of clean ones the highest
        # are the hardest, and what seems hidden in clean words without spaces.
        scores = word_scores(list(telling), table) + bias
        positive = [w for w, s in zip(telling, scores, strict=True) if s > -0.2 and (seen[1][w] > 1 or s > 0.3)] or positive
        hard = np.argsort(-word_scores(clean, table))[: NEGATIVES // 4]
        glued = ("".join(clean[i] for i in draw.integers(len(clean), size=8)) for _ in range(GLUED if clean else 0))
        seeming = [hidden_word(w, table) for w in glued if len(w) > LETTERS - 2]
        doubt = max(0.0, float(np.quantile([s for s, _ in seeming], 0.75)) + bias) if seeming else 0.0
        some = list(dict.fromkeys([*(w for _, w in seeming if w not in seen[1]), *(clean[i] for i in hard), *some]))[:NEGATIVES]
    x = np.array([evidence(np.repeat(word_scores(list(bags[i]), table, doubt) + bias, list(bags[i].values()))) for i in np.flatnonzero(~fit)]).reshape(-1, 6)
    return Model(table, bias, doubt, _logistic(x, y[~fit]) if len(set(y[~fit])) == 2 else np.array([4.0, 0, 0, 0, 0, 0]))


def fitted(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the texts of ``docs(id, text)`` that ``labels(id, toxic)`` covers, except those that
    ``held_out`` names. Of more than SAMPLE_TEXTS labelled texts, those with the smallest hash of their id
    are taken; only training is bounded so. Words are counted where the texts are and one task learns from
    the counts, so the driver gets the finished model alone."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out("id")).select("id", "toxic").dropDuplicates(["id"])
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_TEXTS)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [sorted(Counter(words(t.as_py() or "")).items()) for t in batch.column(1)]
            lists = pa.array([[w for w, _ in b] for b in bags], pa.list_(pa.string())), pa.array([[n for _, n in b] for b in bags], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists, batch.column(2)], ["id", "words", "counts", "toxic"])

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one: dict[str, str] = {}  # each word once in memory
        rows = []
        for batch in batches:
            for i, ws, ns, toxic in zip(*batch.columns, strict=True):
                rows.append((i.as_py(), {one.setdefault(w, w): n for w, n in zip(ws.as_py(), ns.as_py(), strict=True)}, toxic.as_py()))
        rows.sort(key=lambda r: (r[0], list(r[1].items())))
        model = learn([bag for _, bag, _ in rows], [toxic for _, _, toxic in rows])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])

    kind = {f.name: f.dataType.simpleString() for f in (docs.schema["id"], known.schema["toxic"])}
    rows = docs.select("id", "text").join(F.broadcast(chosen), "id").select("id", "text", "toxic")
    rows = rows.mapInArrow(counted, f"id {kind['id']}, words ARRAY<STRING>, counts ARRAY<BIGINT>, toxic {kind['toxic']}")
    return pickle.loads(rows.repartition(1).mapInArrow(learnt, "model BINARY").first().model)


def held_out(key: str):
    """A fifth of the ids, whose labels are never learnt from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def scores(texts: Iterator[pa.Array], model: Model) -> Iterator[np.ndarray]:
    """The scores of whole texts, batch by batch; null and empty ones have that of a text without words."""
    known: dict[str, float] = {}
    for batch in texts:
        found = [words(t.as_py() or "") for t in batch]
        new = list({w for t in found for w in t} - known.keys())
        if len(known) > 400_000:
            known = {}
            new = list({w for t in found for w in t})
        known.update(zip(new, (word_scores(new, model.table, model.doubt) + model.bias).tolist(), strict=True))
        yield model.score(np.array([evidence(np.fromiter(map(known.__getitem__, t), np.float64, len(t))) for t in found]))


def _small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for batch in batches for at in range(0, len(batch), rows))


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``(id, score, predicted)`` for every row of ``docs(id, text)``: the score of the whole text from 0
    to 1, and whether it is at least 0.5. Null and empty texts have the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = itertools.tee(_small(batches))
        for part, found in zip(ids, scores((b.column(1) for b in texts), shared.value), strict=True):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found), pa.array((found >= 0.5).astype(np.int32))], ["id", "score", "predicted"])

    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, score DOUBLE, predicted INT")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, whatever their columns, whose ``text`` scores below 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, texts = itertools.tee(_small(batches))
        for part, found in zip(rows, scores((b.column("text") for b in texts), shared.value), strict=True):
            yield part.filter(pa.array(found < 0.5))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every whole text of ``documents``, learnt from ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select(F.col("doc_id").alias("id"), "toxic")
    scored = toxicity(docs, fitted(docs, labels))
    return scored.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", "predicted")
