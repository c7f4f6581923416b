"""Subword encoding and decoding with a merge-type SentencePiece vocabulary.

A text is split where no piece can span: before each run of blanks and around
line ends.  Within such a part an agenda holds all adjacent symbol pairs that
form a piece, ordered by the piece's score and then by position; the best pair is
merged until the agenda is empty.  The agendas of all short parts of a batch lie in
one array, and each round merges the best pair of every part; a long part has a heap
of its own.  Characters outside the vocabulary become one piece for each of their
UTF-8 bytes.

Parts repeat a lot, so each worker keeps a bounded table of parts already
encoded.  Every part that enters the table is first compared with what the
sentencepiece library returns for it; a difference stops the job.

Texts that are null or empty have no pieces and decode to an empty text.
"""

from __future__ import annotations

import bisect
import hashlib
import heapq
import re
from collections.abc import Iterator
from copy import copy
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from velostar.llm.rows import Parts, fields, map_texts

BLANK = "▁"

#: Parts that a task keeps, and their characters; beyond either the table starts anew.
KEPT_PARTS, KEPT_CHARS = 300_000, 1 << 24

#: Parts up to this many characters are merged together in one array.
SHORT_PART = 48

_NO_PAIR = np.int64(1 << 30)


class PieceCodec:
    """Encodes and decodes with the pieces and scores of one model file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.vocab_size()
        if any(lib.is_unused(i) for i in range(size)):
            raise ValueError("vocabularies with unused pieces are not supported")
        self.names = [lib.id_to_piece(i) for i in range(size)]
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.names) if not special[i]}
        self.order = {p: -lib.get_score(i) for p, i in self.ids.items()}
        self.bytes = {i: int(p[3:5], 16) for i, p in enumerate(self.names) if lib.is_byte(i)}
        self.of_byte = {b: i for i, b in self.bytes.items()}
        if len(self.of_byte) != 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        if any(re.search(f"[^{BLANK}]{BLANK}|\n", p) for p in self.ids):
            raise ValueError("pieces that span words or lines are not supported")
        self.parts = re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n")
        self._index_pairs()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, str] = {}
        self.lossy: dict[str, str] = {}
        self.chars = 0

    def for_task(self) -> PieceCodec:
        """The same vocabulary with a table of parts that goes when the task ends."""
        codec = copy(self)
        codec._forget()
        return codec

    def _index_pairs(self) -> None:
        """Sorted keys of all symbol pairs that form a piece, with its number and rank."""
        chars = sorted(set("".join(self.ids)) - self.ids.keys())
        self.symbols = [*self.names, *chars, None]  # the last stands for all other characters
        number = {**self.ids, **{c: len(self.names) + i for i, c in enumerate(chars)}}
        self.of_char = np.full(0x110000, len(self.symbols) - 1, np.int64)
        for symbol, i in number.items():
            if len(symbol) == 1:
                self.of_char[ord(symbol)] = i
        ranks = {x: r for r, x in enumerate(sorted(set(self.order.values())))}
        pairs = sorted((number[p[:k]] * len(self.symbols) + number[p[k:]], i, ranks[self.order[p]])
                       for p, i in self.ids.items() for k in range(1, len(p))
                       if p[:k] in number and p[k:] in number)
        self.pair_keys, self.pair_piece, self.pair_rank = np.array(pairs, np.int64).reshape(-1, 3).T.copy()

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left * len(self.symbols) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_rank[at], _NO_PAIR), self.pair_piece[at]

    def encode_short(self, parts: list[str]) -> list[list[int]]:
        """Merge the symbols of many non-empty parts side by side."""
        chars = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        part = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        symbol, place = self.of_char[chars], np.arange(len(chars))
        rank, piece = np.full(len(chars), _NO_PAIR), np.zeros(len(chars), np.int64)
        rank[:-1], piece[:-1] = self._look_up(symbol[:-1], symbol[1:])
        rank[:-1][part[:-1] != part[1:]] = _NO_PAIR
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            firsts = np.flatnonzero(np.diff(part, prepend=-1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), firsts)
            merging = best >> 32 < _NO_PAIR
            at = best[merging] & 0xFFFFFFFF
            symbol[at] = piece[at]
            keep = np.repeat(merging, np.diff(firsts, append=len(part)))
            done.append((place[~keep], symbol[~keep]))
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            at = moved[at]
            part, symbol, place, rank, piece = (x[keep] for x in (part, symbol, place, rank, piece))
            rank[at] = _NO_PAIR
            for i in (at[at > 0] - 1, at[at < len(part) - 1]):
                i = i[part[i] == part[i + 1]]
                rank[i], piece[i] = self._look_up(symbol[i], symbol[i + 1])
        places, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(places)
        places, symbols = places[order], symbols[order]
        ends = np.searchsorted(places, np.cumsum([len(p) for p in parts])).tolist()
        ids = symbols.tolist()
        out = [ids[a:b] for a, b in zip([0, *ends], ends)]
        for i in np.unique(np.searchsorted(ends, np.flatnonzero(symbols >= len(self.names)), "right")):
            first = ends[i - 1] if i else 0
            out[i] = [x for s, k in zip(out[i], places[first:ends[i]]) for x in (
                [s] if s < len(self.names) else [self.of_byte[b] for b in chr(chars[k]).encode()])]
        return out

    def encode_part(self, part: str) -> list[int]:
        """Merge the symbols of one part of any length."""
        symbols: list[str | None] = list(part)
        order, n = self.order, len(part)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(order[p], i, p) for i in range(n - 1) if (p := part[i:i + 2]) in order]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] is None or j >= n or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (p := pair + symbols[k]) in order:
                    heapq.heappush(agenda, (order[p], i, p))
            if (h := before[i]) >= 0 and (p := symbols[h] + pair) in order:
                heapq.heappush(agenda, (order[p], h, p))
        out: list[int] = []
        for s in symbols:
            if s is not None:
                if (i := self.ids.get(s)) is not None:
                    out.append(i)
                else:
                    out.extend(self.of_byte[b] for b in s.encode())
        return out

    def decode_part(self, ids: list[int]) -> str:
        """The text of some pieces, blanks as spaces."""
        if self.bytes.keys().isdisjoint(ids):
            return "".join([self.names[i] for i in ids]).replace(BLANK, " ")
        data = b"".join(bytes([self.bytes[i]]) if i in self.bytes else self.names[i].encode()
                        for i in ids)
        return data.decode(errors="replace").replace(BLANK, " ")

    def _learn(self, parts: set[str]) -> None:
        if len(self.known) > KEPT_PARTS or self.chars > KEPT_CHARS:
            self._forget()
        new = sorted((p for p in parts if p not in self.known), key=len)
        if not new:
            return
        short = bisect.bisect_right(new, SHORT_PART, key=len)
        coded = self.encode_short(new[:short]) + [self.encode_part(p) for p in new[short:]]
        # The library puts a blank before each text, so only parts that have one can be compared
        # alone; others (at the start of a line) are compared behind a line end.
        texts = [p[1:] if p[0] == BLANK else "\n" + p for p in new]
        line_end = [self.ids.get(BLANK), self.of_byte[10]]
        for part, ids, theirs in zip(new, coded, self.library.encode(texts, num_threads=1)):
            whole = ids if part[0] == BLANK else line_end + ids
            if part != BLANK and whole != theirs:
                raise ValueError(f"encoding differs from the sentencepiece library: {part!r}")
            self.known[part] = ",".join(map(str, ids))
            self.chars += len(part) + len(self.known[part])
            if (text := self.decode_part(ids)) != part.replace(BLANK, " "):
                self.lossy[part] = text

    def encode_texts(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its ids, joined by commas, and the text they decode to."""
        split = [self.parts.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        self._learn(set().union(*split))
        known, lossy = self.known, self.lossy
        for text, parts in zip(texts, split):
            if lossy and not lossy.keys().isdisjoint(parts):
                decoded = "".join(lossy.get(p) or p.replace(BLANK, " ") for p in parts)[1:]
            else:
                decoded = text.replace(BLANK, " ")
            yield ",".join(map(known.__getitem__, parts)), decoded


@lru_cache(maxsize=2)
def _codec(name: str) -> PieceCodec:
    with open(SparkFiles.get(name), "rb") as f:
        return PieceCodec(f.read())


def _groups(texts: list[str], chars: int = 1 << 20) -> Iterator[list[str]]:
    group, size = [], 0
    for t in texts:
        group.append(t)
        size += len(t)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode(docs: DataFrame, model_path: str, keep: list[str | Column], text_col: str = "text",
           with_ids: bool = True) -> DataFrame:
    """The columns ``keep`` with each text's pieces.

    Adds ``n_tokens``, ``ids`` (array of int; only if ``with_ids``), ``decoded``,
    ``ids_sha256`` (of the decimal ids joined by commas) and ``decoded_sha256``.
    The kept columns stay apart from the added ones in a struct ``kept``, so their names
    may clash.  ``model_path`` is a file that the driver can read; Spark ships it to the
    executors.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rpartition("/")[2]

    def run():
        codec = _codec(name).for_task()

        def texts_to_ids(texts: pa.Array) -> Parts:
            for group in _groups([t or "" for t in texts.to_pylist()]):
                ids, decoded = zip(*codec.encode_texts(group))
                columns = [
                    pa.array([s.count(",") + 1 if s else 0 for s in ids], pa.int64()),
                    pa.array([hashlib.sha256(s.encode()).hexdigest() for s in ids]),
                    pa.array([hashlib.sha256(s.encode()).hexdigest() for s in decoded]),
                ]
                if with_ids:
                    columns += [pa.array([[int(x) for x in s.split(",")] if s else [] for s in ids],
                                         pa.list_(pa.int32())), pa.array(decoded)]
                yield len(group), columns

        return texts_to_ids

    added = {"n_tokens": LongType(), "ids_sha256": StringType(), "decoded_sha256": StringType()}
    if with_ids:
        added |= {"ids": ArrayType(IntegerType()), "decoded": StringType()}
    return map_texts(docs, keep, text_col, fields(**added), run)
