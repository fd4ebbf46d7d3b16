"""SentencePiece BPE in both directions, with vectorised merge rounds.

A text is cut into words where no piece of the vocabulary could reach across,
and a worker encodes each distinct word once.  New words lie side by side in
flat arrays of symbols.  Each round finds the best pair of every word, joins it
from the left, and closes the gaps, until no pair is left.
"""

from __future__ import annotations

import codecs
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haemoflow.llm.hashing import HashIndex
from haemoflow.llm.support import chunks, lean_batches, ragged

MARK = "▁"  # stands for a space within pieces
MOST_WORDS, MOST_CHARACTERS = 500_000, 1 << 24  # what a worker remembers before it starts afresh
# Ways to cut a text into words: before the spaces that follow a word, or not at all.
SPLITTERS = [re.compile(p) for p in (r" *[^ ]+| +", r"(?s:.)+")]
_NONE = np.int64(1) << 40  # a rank below all pieces

# A broken byte sequence gives one U+FFFD for each byte.
codecs.register_error("replace-each-byte", lambda e: ("�", e.start + 1))


class PieceBPE:
    """The vocabulary of a SentencePiece BPE model with byte fallback that takes texts as they are, as sorted arrays."""

    def __init__(self, model: bytes) -> None:
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        if own.normalize("  Ａ ") != MARK * 3 + "Ａ" + MARK or own.piece_to_id("<0x00>") == own.unk_id():
            raise ValueError("only models with byte fallback and without normalisation are supported")
        size = own.vocab_size()
        self.begin, self.end = own.bos_id(), own.eos_id()
        self.of_byte = np.array([own.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        plain = [i for i in range(size) if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i))]
        number = {own.id_to_piece(i).replace(MARK, " "): i for i in plain}

        spelled = {i: text.encode() for text, i in number.items()} | {int(i): bytes([b]) for b, i in enumerate(self.of_byte)}
        spelled[own.unk_id()] = " ⁇ ".encode()
        spelling = [spelled.get(i, b"") for i in range(size)]
        self.lengths = np.array([len(x) for x in spelling], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelling), np.uint8)
        self.control = np.array([own.is_control(i) for i in range(size)])

        # Characters that occur within pieces but are none themselves get numbers after all pieces.
        self.pieces = size
        symbol = dict(number)
        for c in sorted({c for text in number for c in text} - number.keys()):
            symbol[c] = size + len(symbol) - len(number)
        characters = np.array([[ord(c), i] for c, i in symbol.items() if len(c) == 1], np.int64)
        self.character = HashIndex(2 * len(characters)).add(characters[:, 0].copy(), characters[:, 1].copy())

        # The best piece has rank 0; pieces of equal score share a rank.
        _, rank = np.unique([-own.get_score(i) for i in plain], return_inverse=True)
        self.rank = np.full(size, _NONE, np.int64)
        self.rank[plain] = rank
        joins = [(symbol[t[:k]] << 32 | symbol[t[k:]], i) for t, i in number.items() for k in range(1, len(t)) if t[:k] in symbol and t[k:] in symbol]
        joins = np.array(joins, np.int64)
        self.joined = HashIndex(2 * len(joins)).add(joins[:, 0].copy(), joins[:, 1].copy())
        beside = np.unique([ord(a) << 32 | ord(b) for t in number for a, b in zip(t, t[1:])])
        self.beside = HashIndex(2 * len(beside)).add(beside, np.zeros(len(beside), np.int64))
        # Cutting depends on two neighbouring characters alone, so a way that cuts no piece cuts no merge.
        self.splitter = next(s for s in SPLITTERS if all(len(s.findall(text)) == 1 for text in number))
        self._forget()

    def _forget(self) -> None:
        self.words: defaultdict[str, int] = defaultdict(count().__next__)
        self.characters = 0
        self.word_size, self.word_start = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.word_ids = np.zeros(0, np.int32)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of symbols makes (-1: none), and its rank."""
        made = self.joined.get(left << 32 | right)
        return made, np.where(made < 0, _NONE, self.rank[made])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        lengths = np.array([len(w) for w in words], np.int64)
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        # Where no piece holds two characters side by side, no merge reaches across: a segment ends there.
        cut = np.ones(len(points), bool)
        cut[1:] = (word[1:] != word[:-1]) | (self.beside.get(points[:-1] << 32 | points[1:]) < 0)
        symbol, place = self._merge(self.character.get(points), np.cumsum(cut) - 1)

        own = (symbol >= 0) & (symbol < self.pieces)
        spelled = np.where(own, 1, 1 + (points[place] > 0x7F) + (points[place] > 0x7FF) + (points[place] > 0xFFFF))
        ids = np.repeat(symbol, spelled)
        if not own.all():
            raw = "".join(map(chr, points[place[~own]].tolist())).encode()
            ids[np.repeat(~own, spelled)] = self.of_byte[np.frombuffer(raw, np.uint8)]
        return ids, np.bincount(np.repeat(word[place], spelled), minlength=len(words))

    def _merge(self, symbol: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all segments side by side; returns the symbols left and where each begins.

        A round joins the best pair of each segment wherever it occurs, from
        the left.  It stops behind a join that makes a pair as good or better,
        since that one would go first.
        """
        place = np.arange(len(symbol))
        done_symbol, done_place = [], []
        while len(symbol):
            made, rank = np.full(len(symbol), -1, np.int64), np.full(len(symbol), _NONE, np.int64)
            same = np.flatnonzero(segment[1:] == segment[:-1])
            made[same], rank[same] = self._pairs(symbol[same], symbol[same + 1])
            first = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
            size = np.diff(np.r_[first, len(segment)])
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            moving = best < _NONE
            done_symbol.append(symbol[~moving])
            done_place.append(place[~moving])
            hits = np.flatnonzero(moving & (rank == best))
            if not len(hits):
                break
            # Of pairs that overlap, every other one from the left.
            chain = np.r_[True, hits[1:] != hits[:-1] + 1]
            hits = hits[(np.arange(len(hits)) - np.flatnonzero(chain)[np.cumsum(chain) - 1]) % 2 == 0]

            piece, home = made[hits], segment[hits]
            before, behind = np.maximum(hits - 1, 0), np.minimum(hits + 2, len(symbol) - 1)
            left = symbol[before]
            touching = np.flatnonzero(hits[1:] == hits[:-1] + 2) + 1
            left[touching] = piece[touching - 1]
            on_left = np.where((hits > 0) & (segment[before] == home), self._pairs(left, piece)[1], _NONE)
            on_right = np.where((hits + 2 < len(symbol)) & (segment[behind] == home), self._pairs(piece, symbol[behind])[1], _NONE)
            stops = np.minimum(on_left, on_right) <= rank[hits]
            earlier = np.cumsum(stops) - stops
            begins = np.r_[True, home[1:] != home[:-1]]
            hits = hits[earlier == earlier[np.flatnonzero(begins)][np.cumsum(begins) - 1]]

            symbol[hits] = made[hits]
            moving[hits + 1] = False
            symbol, place, segment = symbol[moving], place[moving], segment[moving]
        symbol, place = np.concatenate(done_symbol), np.concatenate(done_place)
        order = np.argsort(place)
        return symbol[order], place[order]

    def _learn(self) -> None:
        """Encode the words that were met since the last call."""
        known = len(self.word_size)
        new = list(islice(reversed(self.words), len(self.words) - known))[::-1]
        if new:
            ids, size = self.encode_words(new)
            self.characters += sum(map(len, new))
            self.word_start = np.r_[self.word_start, len(self.word_ids) + np.cumsum(size) - size]
            self.word_size = np.r_[self.word_size, size]
            self.word_ids = np.r_[self.word_ids, ids.astype(np.int32)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, without begin and end, and how many each text has."""
        if len(self.words) > MOST_WORDS or self.characters > MOST_CHARACTERS:
            self._forget()
        words, per_text = [], []
        for text in texts:
            found = self.splitter.findall(" " + text.replace(MARK, " ")) if text else []
            words += found
            per_text.append(len(found))
        word = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        self._learn()
        size = self.word_size[word]
        ends = np.r_[0, np.cumsum(size)][np.r_[0, np.cumsum(per_text)].astype(np.int64)]
        return self.word_ids[ragged(self.word_start[word], size)], np.diff(ends)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ``counts[i]`` ids: without the space put before it, and without begin and end."""
        size = self.lengths[ids]
        data = self.bytes[ragged(self.starts[ids], size)].tobytes()
        borders = np.r_[0, np.cumsum(counts)]
        ends = np.r_[0, np.cumsum(size)][borders].tolist()
        spoken = np.r_[np.flatnonzero(~self.control[ids]), len(ids)]
        opening = spoken[np.searchsorted(spoken, borders[:-1])]
        spaced = np.r_[ids, self.end][opening]
        marked = self.lengths[spaced] > 0
        marked[marked] = self.bytes[self.starts[spaced[marked]]] == 0x20
        marked &= ~np.isin(spaced, self.of_byte)
        return [data[a + m : b].decode("utf-8", "replace-each-byte") if b > a else "" for a, b, m in zip(ends, ends[1:], marked.tolist())]


@lru_cache(maxsize=4)
def codec(model: bytes) -> PieceBPE:
    """The codec of a model file's content, built once in each Python worker."""
    return PieceBPE(model)


def encode_documents(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """Encode each row's whole text with the SentencePiece model file ``model``, with begin and end ids.

    Returns the key, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit
    integers), and with ``decoded`` also ``decoded``, the text made again from
    the ids.  A null or empty text has the begin and end ids alone; repeated
    rows are encoded each; other columns are left out.
    """
    lean_batches(docs.sparkSession)
    with open(model, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(content.value)
        begin, end = (np.array([i], "<u4").tobytes() for i in (bpe.begin, bpe.end))
        for batch in chunks(batches, "text"):
            ids, counts = bpe.encode(batch.column("text").fill_null("").to_pylist())
            raw = ids.astype("<u4").tobytes()
            ends = (np.r_[0, np.cumsum(counts)] * 4).tolist()
            coded = [begin + raw[a:b] + end for a, b in zip(ends, ends[1:])]
            out = [batch.column("key"), pa.array(counts + 2, pa.int64()), pa.array(coded, pa.binary())]
            if decoded:
                out.append(pa.array(bpe.decode(ids, counts), pa.string()))
            yield pa.RecordBatch.from_arrays(out, names=["key", "n_tokens", "ids", "decoded"][: len(out)])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {kind}, n_tokens long, ids binary" + ", decoded string" * decoded
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
