"""Byte-level BPE in both directions: speculate, verify, and merge exactly only where needed.

Texts are cut into words with array operations, and a worker encodes each
distinct word once:

1. Greedy longest match proposes tokens for all words in lockstep.
2. Every adjacent pair of proposed tokens is checked.  Two neighbours are
   compatible when no merge rule would have joined pieces across their
   border; a word whose pairs are all compatible is encoded as merging in rule
   order would encode it.
3. Words with an incompatible pair are merged exactly, rule by rule.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from haemoflow.llm.hashing import HashIndex, placed
from haemoflow.llm.support import chunks, lean_batches, ragged

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
LONG_WORD = 64  # bytes; longer words are merged with a heap, one at a time
MOST_WORDS = 500_000  # distinct words that a worker remembers before it starts afresh
_NONE = np.int64(1) << 40  # a rank above all rules


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of each code point: white space, letter, number or other."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    out = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, every):
            first, last = ord(m[0][0]), ord(m[0][-1])
            out[first : last + 1] = kind
    return out


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: itself, or the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBPE:
    """The vocabulary and merge rules of a ``tokenizers`` JSON file, as sorted arrays."""

    def __init__(self, spec: str) -> None:
        data = json.loads(spec)
        letters = _byte_letters()
        vocab = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        spelled = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in self.special}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        size = max(spelled) + 1
        spelling = [spelled.get(i, b"") for i in range(size)]
        self.lengths = np.array([len(x) for x in spelling], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelling), np.uint8)
        self.of_byte = np.zeros(256, np.int64)
        for token, i in vocab.items():
            if len(token) == 1:
                self.of_byte[letters[token]] = i

        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        # For each token the rule that makes it (-1: a single byte) and its two parts.
        self.rule = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.rule[made], self.left[made], self.right[made] = np.arange(len(made)), left, right
        self.joins = left << 32 | right
        self.rule_of = HashIndex(2 * len(pairs)).add(self.joins, np.arange(len(pairs)))
        self.made = made
        self._forget()
        self._grow_trie([(i, b) for i, b in spelled.items() if b and i not in self.special.values()])
        self.splitter = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def _grow_trie(self, tokens: list[tuple[int, bytes]]) -> None:
        """The node that each ``node << 8 | byte`` leads to, and the token that ends at each node."""
        nodes: dict[bytes, int] = {b"": 0}
        ends: dict[int, int] = {}
        edges = []
        for i, b in sorted(tokens, key=lambda x: x[1]):
            for k in range(1, len(b) + 1):
                if b[:k] not in nodes:
                    nodes[b[:k]] = len(nodes)
                    edges.append((nodes[b[: k - 1]] << 8 | b[k - 1], nodes[b[:k]]))
            ends[nodes[b]] = i
        e = np.array(edges, np.int64)
        self.edges = HashIndex(2 * len(e)).add(e[:, 0].copy(), e[:, 1].copy())
        self.node_token = np.array([ends.get(n, -1) for n in range(len(nodes))], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rule that joins each pair, or a rank above all rules."""
        rule = self.rule_of.get(left << 32 | right)
        return np.where(rule < 0, _NONE, rule)

    def _propose(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match for all words in lockstep: the word of each token, and the token, in text order."""
        word = np.arange(len(start))
        at, node = start.copy(), np.zeros(len(start), np.int64)
        token, token_end = np.full(len(start), -1, np.int64), start.copy()
        words, tokens = [word[:0]], [token[:0]]  # there may be no words at all
        while len(word):
            inside = at < end
            to = self.edges.get(node << 8 | data[np.minimum(at, len(data) - 1)])
            step = inside & (to >= 0)
            node = np.where(step, to, 0)
            at = at + step
            found = self.node_token[node]
            longer = step & (found >= 0)
            token, token_end = np.where(longer, found, token), np.where(longer, at, token_end)
            stuck = ~step
            if stuck.any():
                words.append(word[stuck])
                tokens.append(token[stuck])
                at = np.where(stuck, token_end, at)
                keep = ~stuck | (at < end)
                word, at, node, end, token, token_end = (x[keep] for x in (word, at, node, end, token, token_end))
        words, tokens = np.concatenate(words), np.concatenate(tokens)
        order = np.argsort(words, kind="stable")
        return words[order], tokens[order]

    def _compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no rule joins pieces across the border of each pair of tokens.

        Go back in time from the finished tokens: undo the younger of the two
        pieces that touch the border.  A pair of pieces existed side by side
        until the younger one's successor was made, so a rule for that pair
        with a lower rank would have fired first.  At equal rank the place
        further left goes first.
        """
        ok = np.ones(len(a), bool)
        live = np.arange(len(a))
        until = np.full(len(a), 2 * _NONE, np.int64)  # twice the rank; plus 1 where the right piece was taken
        while len(live):
            rank = 2 * self._rank(a, b)
            clash = (rank < 2 * _NONE) & (rank < until)
            ok[live[clash]] = False
            ra, rb = self.rule[a], self.rule[b]
            go = ~clash & ((ra >= 0) | (rb >= 0))
            live, a, b, ra, rb = live[go], a[go], b[go], ra[go], rb[go]
            undo_left = ra > rb
            until = np.where(undo_left, 2 * ra, 2 * rb + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return ok

    def _merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words side by side: each turn joins the first pair of lowest rank in every word."""
        word, token = np.repeat(np.arange(len(lengths)), lengths), self.of_byte[data]
        done_words, done_tokens = [], []
        while len(token):
            rank = np.full(len(token), _NONE, np.int64)
            same = np.flatnonzero(word[1:] == word[:-1])
            rank[same] = self._rank(token[same], token[same + 1])
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[first, len(word)])
            best = np.minimum.reduceat(rank, first)
            moving = np.repeat(best < _NONE, size)
            done_words.append(word[~moving])
            done_tokens.append(token[~moving])
            hits = np.flatnonzero(moving & (rank == np.repeat(best, size)))
            hits = hits[np.r_[True, word[hits][1:] != word[hits][:-1]]] if len(hits) else hits
            token[hits] = self.made[rank[hits]]
            keep = moving
            keep[hits + 1] = False
            word, token = word[keep], token[keep]
        words, tokens = np.concatenate(done_words), np.concatenate(done_tokens)
        order = np.argsort(words, kind="stable")
        return words[order], tokens[order]

    def merge_word(self, word: bytes) -> list[int]:
        """Exact merging of one word of any length with a heap of candidate pairs."""
        rules = self._rules
        token = [int(self.of_byte[b]) for b in word]
        after, before = [*range(1, len(token)), -1], [*range(-1, len(token) - 1)]
        heap = [(r, i, token[i], token[i + 1]) for i in range(len(token) - 1) if (r := rules.get((token[i], token[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if token[i] != a or j < 0 or token[j] != b:
                continue
            token[i], token[j], after[i] = int(self.made[r]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (r := rules.get((token[x], token[y]))) is not None:
                    heapq.heappush(heap, (r, x, token[x], token[y]))
        return [t for t in token if t >= 0]

    @property
    def _rules(self) -> dict[tuple[int, int], int]:
        if not hasattr(self, "_rule_of"):
            left, right = (self.joins >> 32).tolist(), (self.joins & 0xFFFFFFFF).tolist()
            self._rule_of = {pair: i for i, pair in enumerate(zip(left, right))}
        return self._rule_of

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and how many each word has."""
        size = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        start = np.cumsum(size) - size
        short = np.flatnonzero(size <= LONG_WORD)
        of, token = self._propose(data, start[short], (start + size)[short])
        border = np.flatnonzero(of[1:] == of[:-1])
        codes, pairs = pd.factorize(token[border] << 32 | token[border + 1])
        wrong = ~self._compatible(pairs >> 32, pairs & 0xFFFFFFFF)[codes]
        failed = np.zeros(len(short), bool)
        failed[of[border[wrong]]] = True
        keep = ~failed[of]
        of, token = short[of[keep]], token[keep]
        again = short[failed]
        if len(again):
            w, t = self._merge(data[ragged(start[again], size[again])], size[again])
            of, token = np.r_[of, again[w]], np.r_[token, t]
        for i in np.flatnonzero(size > LONG_WORD):
            t = self.merge_word(words[i])
            of, token = np.r_[of, np.full(len(t), i)], np.r_[token, t]
        order = np.argsort(of, kind="stable")
        return token[order], np.bincount(of, minlength=len(words))

    def _forget(self) -> None:
        self.words = HashIndex(MOST_WORDS)
        self.word_size, self.word_start = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.word_tokens = np.zeros(0, np.int32)

    def _known(self, whole: str, start: np.ndarray, size: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """The number of each word among those encoded so far; encodes the new ones first."""
        word = self.words.get(prints)
        new = np.flatnonzero(word < 0)
        if len(new):
            codes, distinct = pd.factorize(prints[new])
            if len(self.word_size) and len(self.word_size) + len(distinct) > MOST_WORDS:
                self._forget()
                return self._known(whole, start, size, prints)
            if len(distinct) > MOST_WORDS:
                self.words = HashIndex(len(distinct))
            example = np.empty(len(distinct), np.int64)
            example[codes[::-1]] = new[::-1]
            token, count = self.encode_words(
                [whole[a:b].encode() for a, b in zip(start[example].tolist(), (start + size)[example].tolist())]
            )
            known = len(self.word_size)
            self.words.add(distinct, np.arange(known, known + len(distinct)))
            self.word_start = np.r_[self.word_start, len(self.word_tokens) + np.cumsum(count) - count]
            self.word_size = np.r_[self.word_size, count]
            self.word_tokens = np.r_[self.word_tokens, token.astype(np.int32)]
            word[new] = known + codes
        return word

    def encode(self, texts: list[str], ids: bool = True) -> tuple[np.ndarray | None, np.ndarray]:
        """Token ids of all texts in a row (None unless asked for), and how many each text has."""
        if self.splitter and any(s in t for t in texts for s in self.special):
            return self._encode_special(texts, ids)
        lengths = np.array([len(t) for t in texts], np.int64)
        whole = "".join(texts)
        if not whole:
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        first = np.zeros(len(points) + 1, bool)
        first[np.cumsum(lengths) - lengths] = True
        start = np.flatnonzero(word_starts(points, first[:-1]))
        size = np.diff(np.r_[start, len(points)])
        word = self._known(whole, start, size, _fingerprints(points, start, size))
        per_word = self.word_size[word]
        ends = np.r_[0, np.cumsum(per_word)]
        of_text = np.searchsorted(start, np.r_[0, np.cumsum(lengths)])
        out = np.diff(ends[of_text])
        return (self.word_tokens[ragged(self.word_start[word], per_word)] if ids else None), out

    def _encode_special(self, texts: list[str], ids: bool) -> tuple[np.ndarray | None, np.ndarray]:
        """As ``encode``, where the names of special tokens occur in a text and stand for those tokens."""
        parts = [self.splitter.split(t) for t in texts]
        plain, counts = self.encode([p for x in parts for p in x[::2]])
        ends, k, out, n = np.cumsum(counts), 0, [], []
        for x in parts:
            own = []
            for i, p in enumerate(x):
                if i % 2:
                    own.append(np.array([self.special[p]]))
                else:
                    own.append(plain[ends[k] - counts[k] : ends[k]])
                    k += 1
            out.append(np.concatenate(own))
            n.append(len(out[-1]))
        return (np.concatenate(out) if ids else None), np.array(n, np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ``counts[i]`` ids; bytes that are no UTF-8 become U+FFFD."""
        size = self.lengths[ids]
        data = self.bytes[ragged(self.starts[ids], size)].tobytes()
        ends = np.r_[0, np.cumsum(size)][np.r_[0, np.cumsum(counts)]].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


def word_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where words begin: runs of letters, numbers or other signs, each with the one space before it.

    White space before a word keeps its last character apart, and the endings
    's 't 'm 'd 're 've 'll are words of their own.  ``first`` marks the
    beginnings of texts, which no word crosses.
    """
    kind = _classes()[points]
    begins = first.copy()
    begins[1:] |= kind[1:] != kind[:-1]
    out = begins.copy()
    run = np.flatnonzero(begins & ~first & (kind != SPACE))
    spaced = run[kind[run - 1] == SPACE]
    out[spaced - 1] = True
    out[spaced] = points[spaced - 1] != 0x20

    after = lambda i: np.where(i < len(points), points[np.minimum(i, len(points) - 1)], 0)
    inside = lambda i: (i < len(points)) & ~first[np.minimum(i, len(points) - 1)]
    mark = np.flatnonzero((points == 0x27) & out)
    mark = mark[inside(mark + 1)]
    one, two = after(mark + 1), np.where(inside(mark + 2), after(mark + 2), 0)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    for hit, size in ((mark[short], 1), (mark[long], 2)):
        out[hit + 1] = False
        rest = hit + 1 + size
        rest = rest[inside(rest)]
        out[rest[(kind[rest] == LETTER) & ~begins[rest]]] = True
    return out


def _fingerprints(points: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each word, by which equal words are encoded once."""
    return np.add.reduceat(placed(points, np.arange(len(points)) - np.repeat(start, size)), start).view(np.int64)


@lru_cache(maxsize=4)
def codec(spec: str) -> ByteBPE:
    """The codec of a JSON file's text, built once in each Python worker."""
    return ByteBPE(spec)


def read_spec(path: str) -> str:
    """The text of a tokenizer's JSON file, read where the query is built and sent along with its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """Encode each row's whole text.

    Returns the key, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit
    integers), and with ``decoded`` also ``decoded``, the text made again from
    the ids.  A null or empty text has no tokens; repeated rows are encoded
    each; other columns are left out.
    """
    lean_batches(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(spec.value)
        for batch in chunks(batches, "text"):
            ids, counts = bpe.encode(batch.column("text").fill_null("").to_pylist())
            raw = ids.astype("<u4").tobytes()
            ends = np.r_[0, np.cumsum(counts)] * 4
            out = [
                batch.column("key"),
                pa.array(counts, pa.int64()),
                pa.array([raw[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.binary()),
            ]
            if decoded:
                out.append(pa.array(bpe.decode(ids, counts), pa.string()))
            yield pa.RecordBatch.from_arrays(out, names=["key", "n_tokens", "ids", "decoded"][: len(out)])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {kind}, n_tokens long, ids binary" + ", decoded string" * decoded
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
