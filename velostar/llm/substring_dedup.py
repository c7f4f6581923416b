"""Deleting byte strings that occurred earlier in the corpus.

Every byte goes that is covered by a string of ``length`` bytes which also starts earlier:
in a document with a smaller id, or in the same one further left.  Strings are judged on the
texts as they come, so overlaps count.  All such strings are found:

1. Each string has an anchor, the byte gram in it with the smallest hash.  Neighbouring strings
   mostly share theirs and form a block.  Equal strings have equal anchors and equal bytes on
   one side of them, so blocks that share neither side with another are done.
2. Of blocks that are equal as a whole, the first stays and the others are covered.
3. What is left are blocks around the ends of repeats.  Their suffixes, from the anchor on, are
   sorted within each part of the input and travel front-coded: the length of the prefix shared
   with the one before, and the rest.  A loser tree merges these runs.  It keeps the shared
   prefix of each entry with the winner over it, so no byte known to be equal is compared again.
4. Suffixes that share the anchor now follow each other, and their strings are compared.

A passage that very many documents share has as many different blocks around each of its ends,
all with one anchor.  The strings of such blocks don't meet in one task: each task settles those
that it has several times, and Spark finds the first occurrence of the others by their hash.

* Null texts count as empty.  Texts shorter than ``length`` stay whole.
* Rows that repeat both id and text are one document and get the same result.  Rows without an
  id come first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from velostar.llm import textbytes as tb
from velostar.llm.rows import checkpointed, fields, map_texts, split_by_hash
from velostar.session import storage_path

#: Strings whose smallest gram is looked for at once; the gram has the other bytes.
_WINDOW = 80

#: Different blocks around one anchor that a task compares at once.
MAX_GROUP = 10_000

#: Strings of larger groups that a task holds at once.
_STRINGS = 200_000

#: A block has hashes of the bytes before its anchor and after it, each with the anchor.  A string has
#: ``_WINDOW // 2`` bytes on one side of it at least, so blocks with an equal string share one of the two.
_BLOCK = np.dtype([("gram", "u4"), ("digest", "u8"), ("start", "u4"), ("doc", "u2"), ("n", "u1"), ("left", "u1"),
                   ("before", "u4"), ("after", "u4")])
_FOUND = "id bigint, hash bigint, start int, n int, gram bigint, anchor int, whole boolean"


def blocks(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The blocks of all texts, with starts counted within ``data``; their anchors' hashes; and
    their texts."""
    gram = length - _WINDOW + 1
    if len(data) < length:
        return np.zeros(0, _BLOCK), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.arange(len(data) - gram + 1)
    hashes = tb.range_hashes(tb.byte_values(data), at, at + gram)
    smallest = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    for step in (1, 2, 4, 8, 16, 32, _WINDOW - 64):
        smallest = np.minimum(smallest[:-step], smallest[step:])
    anchor = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(anchor) + 1, bool)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside[:-1] = np.arange(len(anchor)) + length <= offsets[1:][doc]
    new = np.ones(len(anchor) + 1, bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    new |= ~inside
    edges = np.flatnonzero(new)
    starts = edges[inside[edges]]
    ends = edges[np.searchsorted(edges, starts, "right")] if len(starts) else starts
    found = np.zeros(len(starts), _BLOCK)
    found["start"], found["n"], found["left"] = starts, ends - starts, anchor[starts] - starts
    found["digest"] = tb.range_hashes(tb.byte_values(data), starts, ends + length - 1) + found["left"]
    at, own, side = anchor[starts], doc[starts], _WINDOW // 2
    for name, a, b in (("before", at - side, at + gram), ("after", at, at + gram + side)):
        whole = (a >= offsets[own]) & (b <= offsets[own + 1])
        hashes_here = tb.range_hashes(tb.byte_values(data), a[whole], b[whole])
        found[name][whole] = (hashes_here >> np.uint64(32)) | np.uint64(1)  # 0: the text ends there
    return found, hashes[at], own


def _find_blocks(length: int, buckets: int):
    """Blocks packed by bucket, with those that their own part of the input repeats."""
    def run(batches):
        for batch in batches:
            data, offsets = tb.utf8(batch.column("text"))
            keys = np.stack([batch.column(c).to_numpy() for c in ("id", "hash")])
            for a, b in tb.slices(offsets):
                begin = offsets[a:b] - offsets[a]
                found, grams, doc = blocks(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
                used, found["doc"] = np.unique(doc, return_inverse=True)
                found["start"] -= begin[doc].astype(np.uint32)
                found["gram"] = grams >> np.uint64(32)
                bucket = (grams & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                rows, docs = [], np.ascontiguousarray(keys[:, a:b][:, used])
                for k, (i, j) in enumerate(zip(edges, edges[1:])):
                    if j > i:
                        own = found[order[i:j]]
                        first, again = _first_of_equal(own, docs[:, own["doc"]])
                        rows.append((k, own[first].tobytes(), own[again].tobytes(), docs.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], pa.int32() if not i else pa.binary()) for i in range(4)],
                    ["bucket", "first", "again", "docs"])

    return run


def _first_of_equal(found: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indexes of the first of all equal blocks in document order, and of the others.

    ``key`` has each block's document.  Blocks of repeated rows aren't later than each other."""
    order = np.lexsort((found["start"], key[1], key[0], found["digest"], found["gram"]))
    sorted_ = found[order]
    new = np.ones(len(found), bool)
    new[1:] = (sorted_["digest"][1:] != sorted_["digest"][:-1]) | (sorted_["gram"][1:] != sorted_["gram"][:-1])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = (key[:, order] != key[:, first]).any(axis=0) | (sorted_["start"] != found["start"][first])
    return order[new], order[later]


def _match_blocks(batches) -> Iterator[pa.RecordBatch]:
    """Blocks that are covered as a whole, and those whose strings have to be compared."""
    firsts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        for bucket, first, again, docs in zip(*(c.to_pylist() for c in batch.columns)):
            keys = np.frombuffer(docs, np.int64).reshape(2, -1)
            firsts.setdefault(bucket, []).append((np.frombuffer(first, _BLOCK), keys))
            again = np.frombuffer(again, _BLOCK)
            yield _rows(again, keys[:, again["doc"]], True)
    for parts in firsts.values():
        found = np.concatenate([p[0] for p in parts])
        key = np.concatenate([k[:, f["doc"]] for f, k in parts], axis=1)
        parts.clear()
        first, again = _first_of_equal(found, key)
        yield _rows(found[again], key[:, again], True)
        found, key = found[first], key[:, first]
        similar = _repeated(found["gram"], found["before"]) | _repeated(found["gram"], found["after"])
        yield _rows(found[similar], key[:, similar], False)


def _repeated(gram: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Whether another block has the same bytes on one side of the same anchor."""
    _, number, times = np.unique(gram.astype(np.uint64) << np.uint64(32) | side, return_inverse=True, return_counts=True)
    return (times[number] > 1) & (side > 0)


def _rows(found: np.ndarray, key: np.ndarray, whole: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.ascontiguousarray(key[0])), pa.array(np.ascontiguousarray(key[1])),
         *(pa.array(found[c].astype(t)) for c, t in (("start", np.int32), ("n", np.int32), ("gram", np.int64), ("left", np.int32))),
         pa.array(np.full(len(found), whole))], ["id", "hash", "start", "n", "gram", "anchor", "whole"])


# --- sorted suffix runs -------------------------------------------------------------------

def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many bytes two strings share, given that they share the first ``known``."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    differs = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differs.bit_length() + 7) // 8


def front_coded(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted strings as prefixes shared with the one before, and the rest."""
    shared = [0, *map(shared_prefix, suffixes, suffixes[1:])][:len(suffixes)]
    return shared, [s[k:] for s, k in zip(suffixes, shared)]


def merge_runs(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge front-coded runs of (shared prefix, rest, value) with a loser tree.

    Yields each string's prefix shared with the one before, the string and its value.  An
    inner node holds the loser of its match and the prefix it shares with the winner.  The next
    string of the winner's run shares a known prefix with it too, so on its way up only those
    with equal prefixes need a look, and only behind them."""
    size = 1
    while size < max(2, len(runs)):
        size *= 2
    heads: list[bytes | None] = [None] * size
    values: list[object] = [None] * size

    def advance(run: int) -> int:
        """Load a run's next string; returns the prefix shared with its last one."""
        for shared, rest, value in runs[run] if run < len(runs) else ():
            heads[run], values[run] = (heads[run] or b"")[:shared] + rest, value
            return shared
        heads[run] = None
        return -1

    def play(a: int, shared_a: int, b: int, shared_b: int) -> tuple[int, int, int, int]:
        """Winner, its shared prefix with the last output, loser, its shared prefix with the winner."""
        if shared_a != shared_b:
            return (a, shared_a, b, shared_b) if shared_a > shared_b else (b, shared_b, a, shared_a)
        if shared_a < 0:
            return a, -1, b, -1
        shared = shared_prefix(heads[a], heads[b], shared_a)
        if heads[a][shared:] <= heads[b][shared:]:
            return a, shared_a, b, shared
        return b, shared_b, a, shared

    losers: list[tuple[int, int]] = [(0, -1)] * size
    level = [(run, advance(run)) for run in range(size)]
    while len(level) > 1:
        played = [play(*level[i], *level[i + 1]) for i in range(0, len(level), 2)]
        losers[len(played):2 * len(played)] = [(p[2], p[3]) for p in played]
        level = [(p[0], p[1]) for p in played]
    winner, shared = level[0]
    while shared >= 0:
        yield shared, heads[winner], values[winner]
        shared, node = advance(winner), (winner + size) // 2
        while node:
            winner, shared, *losers_here = play(winner, shared, *losers[node])
            losers[node] = tuple(losers_here)
            node //= 2


_RUN = "bucket int, shared binary, rests binary, sizes binary, fronts binary, places binary"
_PLACE = np.dtype([("id", "i8"), ("hash", "i8"), ("start", "i4"), ("n", "i4"), ("left", "i4")])


def _sort_suffixes(length: int, buckets: int):
    """Sorted runs of the suffixes of some blocks, each from its anchor to the block's end."""
    def run(batches):
        for batch in batches:
            found: dict[int, list[tuple[bytes, bytes, tuple]]] = {}
            for id_, hash_, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                text = text.encode()
                for block in wanted:
                    start, n, left = block["start"], block["n"], block["anchor"]
                    found.setdefault(block["gram"] % buckets, []).append(
                        (text[start + left:start + n + length - 1], text[start:start + left], (id_, hash_, start, n, left)))
            rows = []
            for bucket, own in found.items():
                own.sort()
                shared, rests = front_coded([s for s, *_ in own])
                rows.append((bucket, np.array(shared, np.uint8).tobytes(), b"".join(rests),
                             np.array([len(r) for r in rests], np.uint8).tobytes(), b"".join(f for _, f, _ in own),
                             np.array([p for *_, p in own], _PLACE).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.int32() if not i else pa.binary()) for i in range(6)],
                ["bucket", "shared", "rests", "sizes", "fronts", "places"])

    return run


def _read_run(shared: bytes, rests: bytes, sizes: bytes, fronts: bytes, places: bytes):
    at = front = 0
    for known, size, place in zip(shared, sizes, np.frombuffer(places, _PLACE)):
        left = int(place["left"])
        yield known, rests[at:at + size], (fronts[front:front + left], place)
        at, front = at + size, front + left


def _strings(texts: list[bytes], place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block, the start and the hash of every string in some blocks."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = place["n"].astype(np.int64)
    begins = np.cumsum(n + length - 1) - n - length + 1
    owner = np.repeat(np.arange(len(n)), n)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    at = begins[owner] + nth
    return owner, place["start"][owner] + nth, tb.range_hashes(tb.byte_values(data), at, at + length)


def _ranges(owner: np.ndarray, start: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
    """Strings as runs of neighbours: id, hash, first start and number."""
    order = np.lexsort((start, owner))
    owner, start = owner[order], start[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    return [place["id"][owner[first]], place["hash"][owner[first]], start[first].astype(np.int32),
            np.diff(first, append=len(owner)).astype(np.int32)]


def _merge_suffixes(length: int):
    gram = length - _WINDOW + 1

    def compare(group: list[tuple[bytes, np.void]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The strings of blocks around one anchor that an earlier block has too."""
        place = np.array([p for _, p in group], _PLACE)
        owner, start, hashes = _strings([t for t, _ in group], place, length)
        rank = np.empty(len(place), np.int64)  # blocks in document order
        order = np.lexsort((place["hash"], place["id"]))
        key = place[["id", "hash"]][order]
        rank[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        order = np.lexsort((start, rank[owner], hashes))
        h, r, s = hashes[order], rank[owner][order], start[order]
        new = np.ones(len(h), bool)
        new[1:] = h[1:] != h[:-1]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = order[(r != r[first]) | (s != s[first])]
        return owner[later], start[later], place

    def run(batches):
        runs: dict[int, list] = {}
        for batch in batches:
            for bucket, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                runs.setdefault(bucket, []).append(_read_run(*parts))
        for own in runs.values():
            group: list[tuple[bytes, np.void]] = []
            size = 0
            for shared, suffix, (front, place) in merge_runs(own):
                if shared < gram and size > 100_000:  # whole groups only, many at once
                    yield found(compare(group))
                    group, size = [], 0
                group.append((front + suffix, place))
                size += len(front) + len(suffix)
            yield found(compare(group))

    def found(later) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in _ranges(*later)], ["id", "hash", "start", "n"])

    return run


# --- large groups ---------------------------------------------------------------------------

_STRING = "id bigint, hash bigint, start int, n int, gram bigint, string bigint"


def _list_strings(length: int):
    """The first of all equal strings that a task holds, and without ``string`` the later ones."""
    def settle(texts: list[bytes], places: list[tuple], grams: list[int]) -> pa.RecordBatch:
        place = np.array(places, _PLACE)
        owner, start, hashes = _strings(texts, place, length)
        found = np.zeros(len(owner), _BLOCK)
        found["gram"], found["digest"], found["start"] = np.array(grams, np.uint32)[owner], hashes, start
        first, again = _first_of_equal(found, np.stack([place["id"], place["hash"]])[:, owner])
        later = _ranges(owner[again], start[again], place)
        own = [place["id"][owner[first]], place["hash"][owner[first]], start[first].astype(np.int32),
               np.ones(len(first), np.int32)]
        none = pa.nulls(len(later[0]), pa.int64())
        return pa.RecordBatch.from_arrays(
            [*(pa.array(np.concatenate(c)) for c in zip(own, later)),
             *(pa.concat_arrays([pa.array(c), none]) for c in (
                 found["gram"][first].astype(np.int64), hashes[first].view(np.int64)))],
            ["id", "hash", "start", "n", "gram", "string"])

    def run(batches):
        texts, places, grams, size = [], [], [], 0
        for batch in batches:
            for id_, hash_, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                text = text.encode()
                for block in wanted:
                    start, n = block["start"], block["n"]
                    texts.append(text[start:start + n + length - 1])
                    places.append((id_, hash_, start, n, block["anchor"]))
                    grams.append(block["gram"])
                    size += n
                    if size >= _STRINGS:
                        yield settle(texts, places, grams)
                        texts, places, grams, size = [], [], [], 0
        if texts:
            yield settle(texts, places, grams)

    return run


def _later_strings(blocks_: DataFrame, length: int) -> DataFrame:
    """The strings of some blocks that occurred earlier, without gathering those of an anchor."""
    strings = checkpointed(blocks_.mapInArrow(_list_strings(length), _STRING))
    at = F.struct("id", "hash", "start")
    origins = (strings.where("string is not null").groupBy("gram", "string")
               .agg(F.min(at).alias("origin"), F.max(at).alias("latest")).where("origin < latest").drop("latest"))
    later = strings.join(origins, ["gram", "string"]).where(at > F.col("origin"))
    return strings.where("string is null").unionByName(later.select(strings.columns)).select("id", "hash", "start", "n")


# --- putting it together --------------------------------------------------------------------

_SPAN = fields(start=IntegerType(), end=IntegerType())


def _cut(length: int):
    def run(texts: pa.Array, covered: pa.Array):
        spans, kept = [], []
        for text, strings in zip(texts.to_pylist(), covered.to_pylist()):
            data = (text or "").encode()
            if not strings:
                spans.append([])
                kept.append(data)
                continue
            depth = np.zeros(len(data) + 2, np.int8 if len(strings) < 100 else np.int64)
            starts = np.array([s["start"] for s in strings])
            np.add.at(depth, starts + 1, 1)
            np.add.at(depth, starts + np.array([s["n"] for s in strings]) + length, -1)
            inside = np.cumsum(depth, dtype=np.int64) > 0
            edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
            spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
            kept.append(np.frombuffer(data, np.uint8)[~inside[1:-1]].tobytes())
        yield len(kept), [pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                          pa.array(kept, pa.binary())]

    return run


def delete_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id column, the deleted ``spans`` of bytes (start and end),
    and the bytes that are ``kept``, which may end within a character."""
    if length <= _WINDOW + 8 or length > 255:
        raise ValueError(f"strings must have {_WINDOW + 9} to 255 bytes")
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(8, partitions // 3)
    smallest = F.lit(-(1 << 63))
    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), smallest).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("hash"), "text")
    folder = storage_path(spark, "substring_dedup", uuid.uuid4().hex)
    (texts.mapInArrow(_find_blocks(length, buckets), "bucket int, first binary, again binary, docs binary")
     .repartition(buckets, "bucket").mapInArrow(_match_blocks, _FOUND).write.parquet(folder))
    found = spark.read.schema(StructType.fromDDL(_FOUND)).parquet(folder)
    differing = found.where("not whole")
    large = checkpointed(differing.groupBy("gram").count().where(F.col("count") > MAX_GROUP).select("gram"))

    def with_texts(some: DataFrame) -> DataFrame:
        wanted = some.groupBy("id", "hash").agg(
            F.collect_list(F.struct("start", "n", "gram", "anchor")).alias("wanted"))
        return split_by_hash(texts, some)[0].join(wanted, ["id", "hash"]).select("id", "hash", "text", "wanted")

    has_large = not large.isEmpty()
    small = differing.join(F.broadcast(large), "gram", "left_anti") if has_large else differing
    ends = (with_texts(small).mapInArrow(_sort_suffixes(length, partitions), _RUN).repartition(partitions, "bucket")
            .mapInArrow(_merge_suffixes(length), "id bigint, hash bigint, start int, n int"))
    if has_large:
        ends = ends.unionAll(_later_strings(
            with_texts(differing.join(F.broadcast(large), "gram", "left_semi")), length))
    covered = (found.where("whole").select("id", "hash", "start", "n").unionAll(ends)
               .groupBy("id", "hash").agg(F.collect_list(F.struct("start", "n")).alias("covered")))
    some, others = split_by_hash(texts, found)
    rows = some.join(covered, ["id", "hash"], "left").unionByName(others, allowMissingColumns=True)
    cut = map_texts(rows, ["id"], ["text", "covered"], fields(spans=ArrayType(_SPAN), kept_bytes=BinaryType()),
                    lambda: _cut(length))
    return cut.select(F.when(F.col("kept.id") != smallest, F.col("kept.id")).alias(id_col), "spans",
                      F.col("kept_bytes").alias("kept"))
