"""Byte-pair encoding as a finite automaton over tokens.

A token sequence is the encoding of its text exactly when an automaton accepts it that is built by
one gadget per merge, in order. For a merge of ``a`` and ``b`` into ``ab``, the gadget forbids ``b``
after ``a``, lets ``ab`` follow whatever ``a`` may follow, and lets after ``ab`` come what could come
after ``b`` so far. The state after a token is thus fixed by the token, and a gadget is a table row
of parts and time. Whether one token may follow another is read off these rows and then kept in the
transition table. A word is encoded by table-driven
transitions over its characters; only one path is accepted. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
ROWS = 500  # texts at a time


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself where it is visible Latin-1, else
    the next one from U+0100 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in seen else next(rest)) for b in range(256)]


class Automaton:
    """The token automaton of a merge list, for text given in its base symbols."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = ids
        self.label = {i: t for t, i in ids.items()}
        self.starts = {t[:n] for t in ids for n in range(1, len(t) + 1)}
        self.begin: dict = {"": ""}  # a state: its text, and by symbol the next state and a token
        self.states = {"": self.begin}
        self.shorter: dict[int, int] = {}
        n = max(ids.values()) + 1
        self.left, self.right, self.born = list(range(n)), list(range(n)), [0] * n
        self.size = [1] * n  # in symbols
        self.merged: dict[tuple[int, int], int] = {}
        for time, (a, b) in enumerate(merges, 1):
            x, y, xy = ids[a], ids[b], ids[a + b]
            self.merged[x, y] = time
            self.left[xy], self.right[xy], self.born[xy] = x, y, time
            self.size[xy] = self.size[x] + self.size[y]
        self.follows: dict[int, bool] = {}  # by both tokens in one number

    def may_follow(self, x: int, y: int) -> bool:
        """Whether token ``y`` has a transition from the state after token ``x``."""
        known = self.follows.get(x << 20 | y)
        if known is None:
            if len(self.follows) > 1_000_000:
                self.follows.clear()
            known = self.follows[x << 20 | y] = self._resolve(x, y)
        return known

    def _resolve(self, x: int, y: int) -> bool:
        """Trace the transition back through the gadgets that made it, newest first. ``until`` is
        the last gadget that counts: the state after ``ab`` was copied before its own gadget forbade
        anything, and ``ab`` got its transitions after."""
        until = len(self.merged)
        while True:
            if self.merged.get((x, y), until + 1) <= until:
                return False
            if self.born[x] > self.born[y]:
                x, until = self.right[x], self.born[x] - 1
            elif self.born[y]:
                y, until = self.left[y], self.born[y]
            else:
                return True

    def _step(self, state: dict, symbol: str) -> tuple[dict, int]:
        """The longest end of the text read so far that starts a token, and the longest token there."""
        seen = state[""] + symbol
        while seen not in self.starts:
            seen = seen[1:]
        token = seen
        while token not in self.ids:
            token = token[1:]
        made = state[symbol] = (self.states.setdefault(seen, {"": seen}), self.ids[token])
        return made

    def _shorter(self, token: int) -> int:
        """The next shorter token that ends like ``token``."""
        end = self.label[token][1:]
        while end not in self.ids:
            end = end[1:]
        self.shorter[token] = self.ids[end]
        return self.ids[end]

    def encode(self, symbols: list[str]) -> list[int]:
        """The token ids of one word, given as base symbols of which the last has the word-end mark.
        Row ``i`` of the table holds the last token of the first ``i`` symbols' encoding: of the tokens
        that end there, the one that may follow the row where it starts."""
        follows, size, shorter = self.follows.get, self.size, self.shorter
        row, state, i = [-1], self.begin, 0
        for symbol in symbols:
            i += 1
            state, token = state.get(symbol) or self._step(state, symbol)
            while at := i - size[token]:
                ok = follows(row[at] << 20 | token)
                if ok or ok is None and self.may_follow(row[at], token):
                    break
                token = shorter[token] if token in shorter else self._shorter(token)
            row.append(token)
        path, i = [], len(symbols)
        while i:
            path.append(row[i])
            i -= size[row[i]]
        return path[::-1]


def _packed(ids: list[int], automaton: Automaton) -> bytes:
    return struct.pack(f"{len(ids)}i", *ids)


def _written(ids: list[int], automaton: Automaton) -> tuple[int, str, str]:
    return len(ids), " ".join(map(str, ids)), " ".join([automaton.label[i] for i in ids])


class WordTokenizer:
    """Texts to token ids with a vocabulary file of lower-case words: normalise, take special tokens
    out, split into words, encode each word with the automaton. ``form`` turns the ids of a word into
    what is kept of it; frequent words are looked up, in a table of bounded size."""

    KEEP_RUNS, KEEP_WORDS = 1_000_000, 300_000

    def __init__(self, spec: dict, form=lambda ids, automaton: ids):
        model = spec["model"]
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.automaton = Automaton(model["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.automaton.label |= {i: t for t, i in self.special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.split = regex.compile(SPLIT).findall
        self.spaces, self.odd = regex.compile(r"\S+").findall, re.compile("[\x1c-\x1f]")
        self.bytes = dict(zip(range(256), byte_alphabet(), strict=True))
        self.form, self.runs, self.words = form, {}, {}

    def _made(self, run: str) -> tuple:
        """The words of a run of characters without white space, each as ``form`` made it."""
        if len(self.runs) >= self.KEEP_RUNS:
            self.runs.clear()
        ids = []
        for word in [run] if run.isalpha() and run.isascii() else self.split(run):
            known = self.words.get(word)
            if known is None:
                if len(self.words) >= self.KEEP_WORDS:
                    self.words.clear()
                symbols = [*(word if word.isascii() else word.encode("utf-8").decode("latin-1")).translate(self.bytes)]
                symbols[-1] += WORD_END
                known = self.words[word] = tuple(self.automaton.encode(symbols))
            ids += known
        made = self.runs[run] = self.form(ids, self.automaton)
        return made

    def __call__(self, text: str) -> list:
        """What ``form`` made of the ids of each run of text between white space, in order; special
        tokens are runs of their own."""
        out, known, made = [], self.runs.get, self._made
        for part in self.cut.split(text) if "<|" in text else (text,):
            if part in self.special:
                out.append(self.form([self.special[part]], self.automaton))
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}")
            part = part.lower()
            runs = self.spaces(part) if self.odd.search(part) else part.split()
            out += [known(r) or made(r) for r in runs]
        return out


@functools.lru_cache(maxsize=2)
def tokenizer(spec: str, form) -> WordTokenizer:
    """One tokenizer per Python worker and use, with the runs it has met."""
    return WordTokenizer(json.loads(spec), form)


def vocabulary(spark: SparkSession, path: str | None = None):
    """A vocabulary file as a broadcast text of a few MB, read where the plan is made. The default is
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, vocabulary) -> DataFrame:
    """``(id, ids ARRAY<INT>)`` for every row of ``docs(id, text)``: the token ids of the whole text,
    special tokens in it included. Null and empty texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = tokenizer(vocabulary.value, _packed)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                ids = [np.frombuffer(b"".join(split(t.as_py() or "")), np.int32) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])

    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, ids ARRAY<INT>")


def encode_digests(docs: DataFrame, vocabulary) -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)`` for every row of ``docs(id, text)``: the number of
    tokens, and SHA-256 of the decimal ids joined by a space and of the text decoded from them. Both are
    put together from the words' ids and arc labels, without leaving the task that encodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = tokenizer(vocabulary.value, _written)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                runs = split(text.as_py() or "")
                digest = (hashlib.sha256(" ".join([r[i] for r in runs if r[0]]).encode()).hexdigest() for i in (1, 2))
                rows.append((sum([r[0] for r in runs]), *digest))
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING")


def decode(encoded: DataFrame, vocabulary) -> DataFrame:
    """``(id, text)`` for every row of ``encoded(id, ids)``: the labels of the ids, joined by a space.
    Word ends stay marked, as the vocabulary has no decoder of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = tokenizer(vocabulary.value, _packed).automaton.label
        for batch in batches:
            texts = [" ".join([label[i] for i in ids.as_py() or []]) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return encoded.select("id", "ids").mapInArrow(run, f"id {encoded.schema['id'].dataType.simpleString()}, text STRING")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The encoding of every whole text of ``documents`` and its decoding, as digests."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return encode_digests(docs, vocabulary(spark)).withColumnRenamed("id", "doc_id")
