"""Groups of documents whose word shingles are nearly the same.

Two documents link if the Jaccard similarity of their shingle sets reaches a threshold.
All links count, none is estimated:

1. Documents with equal sets are one from here on.
2. If two sets are similar enough, many of the first shingles of each are in both, in any order
   common to all.  Documents with fewer shingles that occur elsewhere have no links and are
   done; only the texts of the others go on.
3. They also share one of an even shorter list of first shingles.  In that order shingles come
   by the number of remaining documents that have them, so passages that many documents
   share don't connect the rest of their texts.  Documents that share a first shingle and have
   sets of about the same size, directly or over others, form a block.
4. Blocks are compared in tiles of bounded size.  Large blocks are split by set size, since
   very different sizes can't link, and then by chance; first each part is compared within
   itself, and parts meet only where that leaves a block in several pieces.
5. In a tile every set has a bitmap of hashed shingles.  The bits that one bitmap has and
   the other lacks bound the overlap from above; sorted arrays give it exactly where the
   bound allows a link.  Documents already in one group aren't compared again.
6. Connected components of all links are the groups.

* A set has the distinct runs of ``size`` words, split at white space, A-Z lower-cased; a text
  with fewer words is one shingle.  Null and empty texts, and texts of white space, have an
  empty set and link with nothing.
* Rows that repeat an id belong to one document, whose group holds all their links.  Rows
  without an id link with nothing.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from velostar.llm import textbytes as tb
from velostar.llm.components import connected_components, stars
from velostar.llm.rows import Parts, checkpointed, fields, map_texts
from velostar.session import storage_path

#: Counters for shingle frequencies, as a power of two.
_COUNTER_BITS = 18

#: From how many doublings of the mean on shingles count as very common.
_VERY_COMMON = 6

#: Documents compared in one tile, and bits of a set's bitmap.
TILE, BITMAP = 2000, 2048

#: First shingles looked up beyond the fewest, as a share of a set.
MORE = Fraction(1, 8)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in order, and where each text's begin."""
    lower = tb.LOWER[data]
    starts, ends, firsts = tb.tokens(lower, offsets, tb.NOT_SPACE)
    words, owner = tb.span_hashes(lower, starts, ends), tb.owners(firsts)
    at = np.arange(len(words))
    last = firsts[1:][owner]
    at = at[(at + size <= last) | (at == firsts[:-1][owner])]
    owner = owner[at]
    hashes = tb.range_hashes(words, at, np.minimum(at + size, last[at]))
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.uint32), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def _each_slice(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = tb.utf8(texts)
    for a, b in tb.slices(offsets):
        yield a, b, *shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size)


def _digest(hashes: np.ndarray, firsts: np.ndarray, salt: int) -> np.ndarray:
    """A digest of each set."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(tb.mix(hashes + np.uint64(salt)), out=total[1:])
    return (total[firsts[1:]] - total[firsts[:-1]]).view(np.int64)


def _digests(size: int):
    """Set sizes with two independent digests of each set."""
    def run(texts: pa.Array) -> Parts:
        for a, b, hashes, firsts in _each_slice(texts, size):
            yield b - a, [pa.array(np.diff(firsts)), *(pa.array(_digest(hashes, firsts, k)) for k in (1, 2))]

    return run


def _counts(texts: DataFrame, size: int) -> np.ndarray:
    """How often shingles occur, in a table of fixed size indexed by their first bits."""
    parts = 16

    def count(batches):
        total = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in batches:
            for *_, hashes, _ in _each_slice(batch.column(0), size):
                total += np.bincount(hashes >> np.uint64(64 - _COUNTER_BITS), minlength=len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(parts), pa.int32()), pa.array([x.tobytes() for x in np.split(total, parts)])],
            ["part", "counts"])

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
            ["part", "counts"])

    schema = "part int, counts binary"
    rows = texts.mapInArrow(count, schema).repartition(parts, "part").mapInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows)] or [
        np.zeros(1 << _COUNTER_BITS, np.int64)])  # 2 MB whatever the input


def _common(texts: DataFrame, size: int) -> np.ndarray:
    """How common shingles are, in doublings of the mean."""
    counts = _counts(texts.select("text"), size)
    return np.maximum(np.log2((counts + 1) / (counts.mean() + 1)), 0).astype(np.int8)


def _chosen(firsts: np.ndarray, rank: np.ndarray, threshold: Fraction,
            more: Fraction = Fraction(0)) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first shingles of each set, those of low ``rank`` before others, and their
    sets: as many as a similar set may lack, one more, and ``more`` of the set's size."""
    n = np.diff(firsts)
    owner = np.repeat(np.arange(len(n)), n)
    order = np.argsort(rank, kind="stable")  # hashes are in order within a text
    order = order[np.argsort(owner[order].astype(np.uint32), kind="stable")]
    need = -(-n * threshold.numerator // threshold.denominator)
    count = n - need + 1 + n * more.numerator // more.denominator
    chosen = order[np.arange(len(order)) - firsts[:-1][owner] < count[owner]]
    return chosen, owner[chosen]


def _shared_shingles(texts: DataFrame, common: np.ndarray, size: int, threshold: Fraction,
                     buckets: int) -> DataFrame:
    """How many of each set's first shingles other sets have among theirs, by digest ``x``."""
    shared = texts.sparkSession.sparkContext.broadcast(common)  # of fixed size

    def pack(batches):
        for batch in batches:
            for a, b, hashes, firsts in _each_slice(batch.column(0), size):
                digests, first = np.unique(_digest(hashes, firsts, 1), return_index=True)
                chosen, owner = _chosen(
                    firsts, shared.value[hashes >> np.uint64(64 - _COUNTER_BITS)], threshold, MORE)
                hashes = hashes[chosen]
                number = np.zeros(b - a, np.uint32)
                number[first] = np.arange(1, len(first) + 1)  # equal sets count once
                hashes, number = hashes[number[owner] > 0], number[owner][number[owner] > 0]
                order = np.argsort(hashes)
                hashes, number = hashes[order], number[order]
                begins = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
                times = np.diff(begins, append=len(hashes))
                # Shingles that several sets have here are settled; others only need to know of them.
                here = np.bincount(number[np.repeat(times > 1, times)], minlength=len(digests) + 1)[1:]
                hashes, number = hashes[begins], np.where(times > 1, 0, number[begins])
                bucket = (hashes >> np.uint64(20)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                known = np.concatenate([[0], digests])  # 0 stands for no set in particular
                rows = [(k, hashes[order[i:j]].tobytes(), _narrow(known[number[order[i:j]]]))
                        for k, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]
                rows.append((a % buckets, None, np.stack([digests, here]).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                        (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "hashes", "sets"])

    def count(batches):
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for bucket, hashes, sets in zip(*(c.to_pylist() for c in batch.columns)):
                if hashes is None:
                    yield counted(*np.frombuffer(sets, np.int64).reshape(2, -1))
                else:
                    found.setdefault(bucket, []).append((np.frombuffer(hashes, np.uint64), _widen(sets)))
        for parts in found.values():
            hashes, sets = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((sets, hashes))
            hashes, sets = hashes[order], sets[order]
            begins = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            ends = np.append(begins[1:], len(hashes)) - 1
            several = (sets[begins] != sets[ends]) | (sets[begins] == 0)
            several = sets[np.repeat(several, ends - begins + 1)]
            yield counted(*np.unique(several[several != 0], return_counts=True))

    def counted(sets: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(sets[times > 0]), pa.array(times[times > 0])], ["x", "shared"])

    return (texts.mapInArrow(pack, "bucket int, hashes binary, sets binary").repartition(buckets, "bucket")
            .mapInArrow(count, "x bigint, shared bigint").groupBy("x").agg(F.sum("shared").alias("shared")))


def _ranked_shingles(docs: DataFrame, common: np.ndarray, size: int, buckets: int) -> DataFrame:
    """The shingles of all documents with their ranks: how many documents have them, in doublings.

    Each slice of documents comes back in several rows; ``owners`` are places in its ``ids``,
    which one of the rows has.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)  # of fixed size
    schema = "bucket int, slice bigint, ids binary, hashes binary, owners binary, ranks binary"
    names = ["bucket", "slice", "ids", "hashes", "owners", "ranks"]
    kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]

    def pack(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for a, b, hashes, firsts in _each_slice(batch.column(1), size):
                # Named by its content, so that a task that runs again gives the same name.
                content = hashlib.blake2b(ids[a:b].tobytes() + firsts.tobytes() + hashes.tobytes(), digest_size=8)
                name = int.from_bytes(content.digest(), "little", signed=True)
                owners = np.repeat(np.arange(b - a, dtype=np.uint32), np.diff(firsts))
                rank = shared.value[hashes >> np.uint64(64 - _COUNTER_BITS)]
                # Very common shingles come last in any case and needn't meet to be counted.
                bucket = np.where(rank >= _VERY_COMMON, buckets, (hashes >> np.uint64(20)) % np.uint64(buckets))
                order = np.argsort(bucket.astype(np.uint32), kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 2, dtype=np.uint64))
                rows = [(k, name, None, hashes[x].tobytes(), owners[x].tobytes(), None)
                        for k, x in enumerate(order[i:j] for i, j in zip(edges[:-1], edges[1:-1])) if len(x)]
                x = order[edges[-2]:]
                rows.append((name % buckets, name, ids[a:b].tobytes(), hashes[x].tobytes(), owners[x].tobytes(),
                             (rank[x] + np.int8(64)).tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def count(batches):
        met: dict[int, list[tuple]] = {}
        for batch in batches:
            ranked = pc.is_valid(batch.column(5))
            yield batch.filter(ranked)
            for row in batch.filter(pc.invert(ranked)).to_pylist():
                met.setdefault(row["bucket"], []).append((row["slice"], row["hashes"], row["owners"]))
        for bucket, rows in met.items():
            hashes = np.concatenate([np.frombuffer(r[1], np.uint64) for r in rows])
            _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
            ranks = np.log2(times).astype(np.int8)[place]
            ends = np.cumsum([len(r[1]) // 8 for r in rows])
            ranked = [(bucket, name, None, own, owners, rank.tobytes())
                      for (name, own, owners), rank in zip(rows, np.split(ranks, ends[:-1]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*ranked), kinds)], names)

    return docs.mapInArrow(pack, schema).repartition(buckets, "bucket").mapInArrow(count, schema)


def _first_shingles(docs: DataFrame, common: np.ndarray, size: int, threshold: Fraction,
                    buckets: int) -> DataFrame:
    """Pairs of documents that share a first shingle, enough to connect all that do."""
    def pack(table: pa.Table) -> pa.Table:
        ids = np.frombuffer(next(x for x in table["ids"].to_pylist() if x is not None), np.int64)
        hashes, owners, ranks = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (
            ("hashes", np.uint64), ("owners", np.uint32), ("ranks", np.int8)))
        order = np.lexsort((hashes, owners))
        hashes, owners, ranks = hashes[order], owners[order], ranks[order]
        new = np.ones(len(hashes), bool)  # slices of repeated rows have one name
        new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        hashes, owners, ranks = hashes[new], owners[new], ranks[new]
        firsts = np.searchsorted(owners, np.arange(len(ids) + 1))
        chosen, owner = _chosen(firsts, ranks, threshold)
        chosen, owner = chosen[ranks[chosen] > 0], owner[ranks[chosen] > 0]  # others have them too
        band = np.log(np.maximum(np.diff(firsts), 1)) * (2 / np.log(threshold.denominator / threshold.numerator))
        hashes, bands, smallest, pairs = _by_hash(hashes[chosen], band.astype(np.uint16)[owner], ids[owner])
        bucket = (hashes >> np.uint64(20)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        hashes, bands, smallest = hashes[order], bands[order], smallest[order]
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        rows = [(k, hashes[i:j].tobytes(), bands[i:j].tobytes(), _narrow(smallest[i:j]))
                for k, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]
        # Pairs found here are passed on as they are.
        rows.append((int(ids[0]) % buckets, None, None, pairs.tobytes()))
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))],
                        ["bucket", "hashes", "bands", "ids"])

    def meet(batches):
        found: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for batch in batches:
            for bucket, hashes, bands, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if hashes is None:
                    yield _edges(np.frombuffer(ids, np.int64).reshape(2, -1))
                else:
                    found.setdefault(bucket, []).append(
                        (np.frombuffer(hashes, np.uint64), np.frombuffer(bands, np.uint16), _widen(ids)))
        for parts in found.values():
            hashes, bands, ids, pairs = _by_hash(*(np.concatenate(x) for x in zip(*parts)))
            # Half a threshold's width each: sets two bands apart may still link.
            near = np.flatnonzero((hashes[1:] == hashes[:-1]) & (bands[1:] - bands[:-1] <= 2))
            yield _edges(stars(*np.concatenate([pairs, [ids[near], ids[near + 1]]], axis=1)))

    return (_ranked_shingles(docs, common, size, buckets).groupBy("slice")
            .applyInArrow(pack, "bucket int, hashes binary, bands binary, ids binary")
            .repartition(buckets, "bucket").mapInArrow(meet, "a bigint, b bigint"))


def _edges(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _by_hash(hashes: np.ndarray, bands: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each hash and band of set sizes once with its smallest id, and the links of that id to
    the other ids there."""
    order = np.lexsort((ids, bands, hashes))
    hashes, bands, ids = hashes[order], bands[order], ids[order]
    new = np.ones(len(ids), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (bands[1:] != bands[:-1])
    smallest = ids[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return hashes[new], bands[new], ids[new], stars(smallest[~new], ids[~new])


def _narrow(ids: np.ndarray) -> bytes:
    """The ids as bytes: each id once, and then short numbers."""
    used, number = np.unique(ids, return_inverse=True)
    kind = np.uint16 if len(used) <= 1 << 16 else np.uint32
    return (np.array([len(used), np.dtype(kind).itemsize], np.int64).tobytes() + used.tobytes()
            + number.astype(kind).tobytes())


def _widen(data: bytes) -> np.ndarray:
    n, width = (int(x) for x in np.frombuffer(data, np.int64, 2))
    return np.frombuffer(data, np.int64, n, 16)[np.frombuffer(data, f"u{width}", offset=16 + 8 * n)]


def tile_links(ids: np.ndarray, hashes: np.ndarray, firsts: np.ndarray, threshold: Fraction
               ) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a tile, found group by group."""
    n = np.diff(firsts)
    bits = np.zeros((len(n), BITMAP // 8), np.uint8)
    owner, bit = np.repeat(np.arange(len(n)), n), (hashes >> np.uint64(30)) % np.uint64(BITMAP)
    np.bitwise_or.at(bits, (owner, (bit >> np.uint64(3)).astype(np.int64)),
                     np.left_shift(1, bit & np.uint64(7)).astype(np.uint8))
    bits = bits.view(np.uint64)
    p, q = threshold.numerator, threshold.denominator
    open_ = np.argsort(-n, kind="stable")
    queue, links = [], []
    while len(open_) or queue:
        if not queue:
            queue.append(open_[0])
            open_ = open_[1:]
        x = queue.pop()
        other = open_[(n[open_] * q >= n[x] * p) & (n[x] * q >= n[open_] * p)]
        # What only one bitmap has, its set alone has: this bounds the overlap from above.
        common = np.minimum(n[x] - np.bitwise_count(bits[x] & ~bits[other]).sum(axis=1, dtype=np.int64),
                            n[other] - np.bitwise_count(bits[other] & ~bits[x]).sum(axis=1, dtype=np.int64))
        own = hashes[firsts[x]:firsts[x + 1]]
        joined = []
        for y in other[common * q >= (n[x] + n[other] - common) * p]:
            theirs = hashes[firsts[y]:firsts[y + 1]]
            at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
            both = int((own[at] == theirs).sum())
            if both * q >= (n[x] + n[y] - both) * p:
                joined.append(y)
                links.append((int(ids[x]), int(ids[y])))
        if joined:
            queue.extend(joined)
            open_ = open_[~np.isin(open_, joined)]
    return links


def _compare(docs: DataFrame, tiles: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Groups within each block of each tile, as links to their smallest ids; ``tiles`` has
    id, tile and block."""
    def run(table: pa.Table) -> pa.Table:
        links = []
        block = table["block"].to_numpy()
        order = np.argsort(block, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            own = table.take(pa.array(rows))
            links += tile_links(own["id"].to_numpy(), *shingle_sets(*tb.utf8(own["text"]), size), threshold)
        a, b = stars(*np.array(links, np.int64).reshape(-1, 2).T)
        return pa.table([pa.array(a), pa.array(b)], ["a", "b"])

    return docs.join(tiles, "id").groupBy("tile").applyInArrow(run, "a bigint, b bigint")


def _in_blocks(docs: DataFrame, blocks: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """All links that connect similar documents of a block; ``blocks`` has id, block and n."""
    sizes = checkpointed(blocks.groupBy("block").agg(F.count("*").alias("members")))
    total = sizes.agg(F.sum("members"), F.max("members")).first()
    if not total[0]:
        return blocks.select(F.col("id").alias("a"), F.col("id").alias("b"))
    bundle = F.pmod(F.xxhash64("block"), F.lit(-(-4 * total[0] // TILE)))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / TILE))
    members = blocks.join(sizes, "block")
    # Small blocks share tiles; parts of large ones have their own.
    tile = F.when(F.col("members") <= TILE, bundle).otherwise(-F.abs(F.xxhash64("block", part)) - 1)
    links = checkpointed(_compare(docs, members.select("id", tile.alias("tile"), "block"), size, threshold))
    if total[1] <= TILE:
        return links
    large = checkpointed(members.where(F.col("members") > TILE).select("id", "block", "n"))
    # So far each document was in one tile only, so its link names its group.
    groups = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    links = checkpointed(links.unionAll(_compare(docs, _between_groups(_grouped(large, groups)), size, threshold)))
    split = checkpointed(_grouped(large, connected_components(links)))
    if split.isEmpty():
        return links
    return links.unionAll(_compare(docs, _everything(split, threshold), size, threshold))


def _grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of blocks that consist of several groups, with their groups."""
    grouped = members.join(groups, members["id"] == groups["node"], "left").select(
        "id", "block", "n", F.coalesce("component", "id").alias("group"))
    pieces = grouped.groupBy("block").agg(F.min("group").alias("x"), F.max("group").alias("y"))
    return grouped.join(pieces.where("x != y").select("block"), "block")


def _between_groups(grouped: DataFrame) -> DataFrame:
    """The first members of all groups of a block meet, in parts of bounded size."""
    first = grouped.groupBy("block", "group").agg(F.min("id").alias("id"))
    members = first.groupBy("block").agg(F.count("*").alias("members"))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / TILE))
    return first.join(members, "block").select("id", F.xxhash64("block", part).alias("tile"), "block")


def _everything(grouped: DataFrame, threshold: Fraction) -> DataFrame:
    """Every two parts of a block whose set sizes allow a link meet in a tile."""
    step = float(np.log(threshold.denominator / threshold.numerator)) + 1e-9
    banded = grouped.withColumn("band", F.floor(F.log("n") / step))
    parts = banded.groupBy("block", "band").agg(F.ceil(2 * F.count("*") / TILE).alias("parts"))
    banded = banded.join(parts, ["block", "band"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    others = parts.select("block", F.col("band").alias("other_band"), F.col("parts").alias("other_parts"))
    pairs = banded.join(others, "block").where(F.abs(F.col("band") - F.col("other_band")) <= 1).select(
        "id", "block", "band", "part", "other_band",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("other_parts") - 1)).alias("other_part"))
    mine, other = F.struct("band", "part"), F.struct(F.col("other_band").alias("band"), F.col("other_part").alias("part"))
    return pairs.select("id", F.xxhash64("block", F.least(mine, other), F.greatest(mine, other)).alias("tile"), "block")


def group(docs: DataFrame, threshold: str = "0.75", size: int = 5, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id column, ``n_shingles`` and ``component_id``, the
    smallest id that a document reaches over links, itself included."""
    limit, spark = Fraction(threshold), docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sets = map_texts(texts, ["id"], "text", fields(n=LongType(), x=LongType(), y=LongType()), lambda: _digests(size))
    sets = checkpointed(sets.select("kept.id", "n", "x", "y"))
    whole = sets.where("id is not null and n > 0")
    first = checkpointed(whole.groupBy("n", "x", "y").agg(F.min("id").alias("first")))
    same = checkpointed(whole.join(first, ["n", "x", "y"]).select("id", "first", "n").distinct())
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = _common(texts, size)
    shared = _shared_shingles(texts.select("text"), common, size, limit, max(8, buckets // 3))
    # A similar set may be smaller and then looks up fewer shingles; all of those are shared.
    enough = F.floor(F.col("n") * float(limit)) * MORE.numerator / MORE.denominator
    open_ = same.where("id = first").join(first, ["first", "n"]).join(shared, "x").where(F.col("shared") >= F.floor(enough))
    folder = storage_path(spark, "near_duplicates", uuid.uuid4().hex)
    texts.join(open_.select("id", "n").distinct(), "id").write.parquet(folder)
    texts = spark.read.schema("id bigint, text string, n bigint").parquet(folder)
    near = _first_shingles(texts.select("id", "text"), common, size, limit, buckets)
    blocks = connected_components(near).select(F.col("node").alias("id"), F.col("component").alias("block"))
    blocks = checkpointed(blocks.join(texts.select("id", "n").distinct(), "id"))
    links = _in_blocks(texts.select("id", "text"), blocks, size, limit)
    groups = connected_components(links.unionAll(same.select(F.col("first").alias("a"), F.col("id").alias("b"))))
    return sets.join(groups, sets["id"] == groups["node"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
