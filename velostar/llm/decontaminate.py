"""Finding benchmark passages in training documents, also with words replaced.

A spaced seed is a mask over consecutive words that ignores some positions.  Every mask
hashes the words it selects at every position, in the benchmark and in the documents, and
Spark joins equal hashes.  A hit fixes how item and document line up; the words around it are
then compared one by one, and the best stretch counts if enough of its words are equal.

Short items have seeds of their own: two of the equal parts that the item falls into, two more
than words may be replaced.  Two parts are always whole, so no such item is missed.  Its equal
words count wherever they stand.  The shortest items have to occur word by word.

Words that an item has in common with many others, such as the start of each question of a
series, tell nothing about the item.  Seeds of more than ``MANY`` different items are left out
of the join, and the words they select don't count: an item is judged by its other words, as if
it had only those.  An item without any other words is judged by all of them.

Documents send only seeds that a filter over the benchmark's hashes lets through.  The filter
has a fixed size; with a larger benchmark it lets more through, and the join sorts them out.

Words are runs of digits, letters (A-Z lower-cased) and non-ASCII characters, so
punctuation and line ends don't matter.

* Null and empty texts match nothing, and an empty benchmark finds nothing.
* Repeated rows each get their own result, and so do repeated items.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType

from velostar.llm import textbytes as tb
from velostar.llm.rows import Parts, checkpointed, fields, map_texts, row_key

#: Word positions that each seed compares (1) and ignores (0).  The last two ignore one position in five
#: and in four, so they also fit where words are replaced at equal distances.
MASKS = ("1101100101", "1110010011", "1011011001", "11110110", "11101110")

#: Equal words that a stretch needs, or this share of an item with fewer words.
MIN_EQUAL, MIN_SHARE = 13, 0.75

#: Items with fewer words than this have no words replaced.
MIN_REPLACED = 10

#: A seed of more items than this is common to them and speaks for none.
MANY = 20

#: Every seed of the benchmark goes to so many partitions, so that a passage which very many documents
#: share is joined by several tasks.
SALTS = 8

_WORD = tb.byte_class(bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256)))
_FINE, _COARSE = 27, 20  # bits of a hash that the two tables of the filter use
_SEED = fields(seed=LongType(), at=IntegerType(), mask=IntegerType())
_LEAK = fields(item=LongType(), first_word=IntegerType(), n_words=IntegerType(), n_equal=IntegerType())


def equal_needed(n_words: int) -> int:
    """How many words of an item a document must have."""
    return n_words if n_words < MIN_REPLACED else min(MIN_EQUAL, math.ceil(MIN_SHARE * n_words))


def is_short(n_words: int) -> bool:
    """Whether a share of the item is enough."""
    return MIN_SHARE * n_words < MIN_EQUAL


def item_masks(n_words: int) -> tuple[str, ...]:
    """The masks that find an item with so many words."""
    if not is_short(n_words):
        return MASKS
    replaced = n_words - equal_needed(n_words)
    if not replaced:
        return ("1" * n_words,) if n_words else ()
    part = n_words // (replaced + 2)
    return tuple("1" * part + "0" * (part * gap) + "1" * part for gap in range(replaced + 1))


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the selected words, and of the mask, at every position where the mask fits."""
    n = max(0, len(words) - len(mask) + 1)
    total = np.full(n, int(mask, 2), np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    return tb.mix(total)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes, and the index of each text's first word."""
    lower = tb.LOWER[data]
    starts, ends, firsts = tb.tokens(lower, offsets, _WORD)
    return tb.span_hashes(lower, starts, ends), firsts


# --- the benchmark ------------------------------------------------------------------------

def _read_items(texts: pa.Array) -> Parts:
    words, firsts = word_hashes(*tb.utf8(texts))
    keys = tb.range_hashes(words, firsts[:-1], firsts[1:]).view(np.int64)
    spans = [words[a:b] for a, b in zip(firsts, firsts[1:])]
    seeds = [[{"seed": seed, "at": at, "mask": int(mask, 2)} for mask in item_masks(len(own))
              for at, seed in enumerate(seed_hashes(own, mask).view(np.int64).tolist())] for own in spans]
    yield len(texts), [pa.array(keys), pa.array([x.tobytes() for x in spans], pa.binary()),
                       pa.array(seeds, pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32()), ("mask", pa.int32())])))]


def _own_words(words: pa.Array, common: pa.Array) -> Parts:
    """For each word of an item a 1 if it counts."""
    found = []
    for item, seeds in zip(words.to_pylist(), common.to_pylist()):
        own = np.ones(len(item) // 8, np.uint8)
        for seed in seeds or []:
            own[[seed["at"] + k for k, used in enumerate(f"{seed['mask']:b}") if used == "1"]] = 0
        found.append((own if own.any() else own + 1).tobytes())
    yield len(found), [pa.array(found, pa.binary())]


@dataclass(frozen=True)
class Benchmark:
    """The items of a benchmark: ``ids`` (item_id, item), different ``items`` (item, words, own) and the
    ``seeds`` that speak for them (seed, item, at)."""

    ids: DataFrame
    items: DataFrame
    seeds: DataFrame

    @classmethod
    def read(cls, table: DataFrame, id_col: str, text_col: str) -> Benchmark:
        """Find the seeds of all items, and which words of each item count."""
        read = checkpointed(map_texts(
            table, [F.col(id_col).cast("bigint").alias("item_id")], text_col,
            fields(item=LongType(), words=BinaryType(), seeds=ArrayType(_SEED)), lambda: _read_items
        ).where(F.size("seeds") > 0))
        different = read.drop("kept").dropDuplicates(["item"])
        seeds = different.select("item", F.inline("seeds"))
        many = seeds.groupBy("seed").agg(F.count_distinct("item").alias("n")).where(F.col("n") > MANY)
        common = seeds.join(many, "seed").groupBy("item").agg(F.collect_list(F.struct("at", "mask")).alias("common"))
        items = checkpointed(map_texts(
            different.join(common, "item", "left"), ["item", "words", F.size("common").alias("n_common")],
            ["words", "common"], fields(own=BinaryType()), lambda: _own_words).select("kept.*", "own"))
        # Where all words count in spite of common seeds, those are all that the item has.
        only = items.where((F.col("n_common") > 0) & (F.instr(F.hex("own"), "00") == 0)).select("item", F.lit(True).alias("only"))
        seeds = seeds.join(many, "seed", "left").join(only, "item", "left").where("n is null or only")
        return cls(read.select("kept.item_id", "item"), items, checkpointed(seeds.select("seed", "item", "at", "mask")))


@dataclass(frozen=True)
class SeedFilter:
    """The masks in use, and which hashes the benchmark may have under them."""

    masks: tuple[str, ...]
    coarse: np.ndarray  # small enough for a processor's cache
    fine: np.ndarray

    @classmethod
    def build(cls, seeds: DataFrame) -> SeedFilter:
        """Gather one bit for each hash; at most 2^27 bits come to the driver, however many seeds there are."""
        place = F.shiftrightunsigned("seed", 64 - _FINE) + 1
        parts = seeds.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
        fine = np.zeros((1 << _FINE) // 8, np.uint8)
        for part, bits in parts:
            fine[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
        masks = tuple(f"{r['mask']:b}" for r in seeds.select("mask").distinct().orderBy("mask").collect())
        return cls(masks, fine.reshape(1 << _COARSE, -1).any(axis=1), fine)

    def seeds(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The index of each text's first seed that may be in the benchmark; their hashes and first words."""
        words, firsts = word_hashes(data, offsets)
        owner = tb.owners(firsts)
        hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for mask in self.masks:
            own = seed_hashes(words, mask)
            at = np.flatnonzero(self.coarse[own >> np.uint64(64 - _COARSE)])
            bit = own[at] >> np.uint64(64 - _FINE)
            at = at[self.fine[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0]
            at = at[owner[at] == owner[at + len(mask) - 1]]
            hashes.append(own[at])
            places.append(at)
        hashes, places = np.concatenate(hashes), np.concatenate(places)
        order = np.argsort(places, kind="stable")
        hashes, places = hashes[order], places[order]
        return np.searchsorted(places, firsts), hashes.view(np.int64), (places - firsts[owner[places]]).astype(np.int32)


# --- the documents ------------------------------------------------------------------------

def _best_stretch(equal: np.ndarray, own: np.ndarray) -> tuple[int, int]:
    """The range with the most equal words of the item's own, each other word costing two."""
    total = np.concatenate([[0], np.cumsum(np.where(equal, own.astype(np.int64), -2))])
    gain = total - np.minimum.accumulate(total)
    last = int(gain.argmax())
    return int(total[:last + 1].argmin()), last


def _compare(text: np.ndarray, lines: list[dict]) -> list[dict]:
    """The items that a text holds, given how they may line up with it."""
    found: dict[int, dict] = {}
    for line in lines:
        words, own, start = np.frombuffer(line["words"], np.uint64), np.frombuffer(line["own"], np.uint8), line["start"]
        a, b = max(start, 0), min(start + len(words), len(text))
        equal, counts = text[a:b] == words[a - start:b - start], own[a - start:b - start]
        size = int(own.sum())
        first, last = _best_stretch(equal, counts)
        n_equal = int((equal & (counts > 0))[first:last].sum())
        same = np.flatnonzero(equal & (counts > 0))
        if n_equal < equal_needed(size) <= len(same) and is_short(size):
            first, last, n_equal = int(same[0]), int(same[-1]) + 1, len(same)
        if n_equal >= equal_needed(size) and n_equal > found.get(line["item"], {"n_equal": 0})["n_equal"]:
            found[line["item"]] = {"item": line["item"], "first_word": a + first, "n_words": last - first, "n_equal": n_equal}
    return list(found.values())


def _leaks(texts: pa.Array, lines: pa.Array) -> Parts:
    rows = np.flatnonzero(pc.is_valid(lines).to_numpy(zero_copy_only=False))
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    data, offsets = tb.utf8(texts.take(pa.array(rows)))
    for a, b in tb.slices(offsets):
        words, firsts = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        for k, row in enumerate(rows[a:b].tolist()):
            found[row] = _compare(words[firsts[k]:firsts[k + 1]], lines[row].as_py())
    yield len(found), [pa.array(found, pa.list_(pa.struct(
        [("item", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("n_equal", pa.int32())])))]


def _scan(docs: DataFrame, benchmark: Benchmark, keep: Sequence[str | Column], id_col: str, text_col: str,
          how: str) -> DataFrame:
    """The columns ``keep`` in a struct ``kept``, and the ``leaks`` of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(SeedFilter.build(benchmark.seeds))  # of fixed size

    def seeds(texts: pa.Array) -> Parts:
        data, offsets = tb.utf8(texts)
        for a, b in tb.slices(offsets):
            first, *columns = shared.value.seeds(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            found = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["seed", "place"])
            yield b - a, [pa.ListArray.from_arrays(pa.array(first, pa.int32()), found)]

    sent = map_texts(docs, [row_key(id_col, text_col).alias("key")], text_col,
                     fields(seeds=ArrayType(fields(seed=LongType(), place=IntegerType()))), lambda: seeds)
    sent = sent.select("kept.key.*", F.inline("seeds")).withColumn("salt", F.pmod("hash", F.lit(SALTS)).cast("int"))
    salted = benchmark.seeds.withColumn("salt", F.explode(F.array(*map(F.lit, range(SALTS)))))
    lines = sent.join(salted, ["seed", "salt"]).select(
        "id", "hash", "item", (F.col("place") - F.col("at")).alias("start")).distinct()
    lines = lines.join(benchmark.items, "item").groupBy("id", "hash").agg(
        F.collect_list(F.struct("item", "start", "words", "own")).alias("lines"))
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("key"))
    rows = rows.select("row", "text", "key.*").join(lines, ["id", "hash"], how)
    return map_texts(rows, ["row.*"], ["text", "lines"], fields(leaks=ArrayType(_LEAK)), lambda: _leaks)


def find(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item found in it: the id column, ``item_id``,
    where the best stretch begins (``first_word``), its ``n_words``, and ``n_equal``, how many words
    that count are equal."""
    items = Benchmark.read(benchmark, item_col, item_text_col)
    found = _scan(docs, items, [F.col(id_col).alias("id")], id_col, text_col, "inner")
    found = found.select(F.col("kept.id").alias("id"), F.inline("leaks")).join(items.ids, "item")
    return found.select(F.col("id").alias(id_col), "item_id", "first_word", "n_words", "n_equal")


def remove(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents without those that hold a benchmark passage."""
    items = Benchmark.read(benchmark, item_col, item_text_col)
    return _scan(docs, items, docs.columns, id_col, text_col, "left").where(F.size("leaks") == 0).select("kept.*")
