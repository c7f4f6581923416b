"""Deleting runs of lines that occurred earlier in the corpus.

Every line goes that is in a run of lines with enough words which also starts earlier: in a
document with a smaller id, or in the same one further up.  Runs are judged on the texts as
they come, so overlaps count.

Two kinds of windows find all such lines: the shortest runs with enough words from each line
on, and the shortest ones up to each line.  A line of a repeated run is in the window that
it begins, or, near the run's end, in the window that ends with the run; both are inside the
run and so repeated too.  Spark finds the first occurrence of every window by its hash.

* Lines are compared byte by byte; empty ones are skipped.  Runs begin and end with words.
* Lines without words go if the next lines with words on both sides go, or if there are none
  on one side.  So nothing is left of a text whose words are all deleted.
* Texts that are null, empty or short of words stay as they are.
* Rows that repeat both id and text are treated alike, as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from velostar.llm import textbytes as tb
from velostar.llm.rows import Parts, checkpointed, fields, map_texts, row_key

_IN_LINE = ~tb.byte_class(b"\n")
_WINDOW = fields(window=LongType(), first=IntegerType(), last=IntegerType())


def windows(data: np.ndarray, offsets: np.ndarray, min_words: int
            ) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each text the index of its first window; and the windows' hashes, first lines and
    last lines."""
    starts, ends, firsts = tb.tokens(data, offsets, _IN_LINE)
    word_starts = tb.tokens(data, offsets, tb.NOT_SPACE)[0]
    words = np.searchsorted(word_starts, np.append(starts, len(data)))  # words before each line
    hashes, owner = tb.span_hashes(data, starts, ends), tb.owners(firsts)
    last = np.searchsorted(words, words[:-1] + min_words) - 1  # closes the window from each line
    has_words = words[1:] > words[:-1]
    begin = np.flatnonzero((last < firsts[1:][owner]) & has_words)
    first = np.searchsorted(words, words[1:] - min_words, "right") - 1  # opens the window up to each line
    end = np.flatnonzero((first >= firsts[:-1][owner]) & has_words)
    end = end[last[first[end]] != end]  # the others are there already
    first, last = np.concatenate([begin, first[end]]), np.concatenate([last[begin], end])
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    line_ends = np.flatnonzero(data == 10)
    number = np.searchsorted(line_ends, starts) - np.searchsorted(line_ends, offsets[:-1])[owner]
    return np.searchsorted(first, firsts), [
        tb.range_hashes(hashes, first, last + 1).view(np.int64),
        number[first].astype(np.int32), number[last].astype(np.int32)]


def _windows(min_words: int):
    def run(texts: pa.Array) -> Parts:
        data, offsets = tb.utf8(texts)
        for a, b in tb.slices(offsets):
            first, columns = windows(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], min_words)
            found = pa.StructArray.from_arrays([pa.array(c) for c in columns], _WINDOW.names)
            yield b - a, [pa.ListArray.from_arrays(pa.array(first, pa.int32()), found)]

    return run


def _with_blanks(lines: list[str], gone: np.ndarray) -> np.ndarray:
    """The deleted lines, with those without words that have no other text beside them."""
    has_words = np.array([bool(x.strip(" \t\x0b\x0c\r")) for x in lines])
    beside = np.concatenate([[True], gone[has_words], [True]])
    before = np.cumsum(has_words) - has_words
    return np.where(has_words, gone, beside[before] & beside[before + 1])


def _delete(texts: pa.Array, runs: pa.Array) -> Parts:
    kept, lines, removed = [], [], []
    for text, spans in zip(texts.to_pylist(), runs.to_pylist()):
        found = text.split("\n") if text else []
        lines.append(len(found))
        if not spans:
            removed.append(0)
            kept.append(text)
            continue
        gone = np.zeros(len(found) + 1, np.int64)
        for span in spans:
            gone[span["first"]] += 1
            gone[span["last"] + 1] -= 1
        gone = _with_blanks(found, np.cumsum(gone[:-1]) > 0)
        removed.append(int(gone.sum()))
        kept.append("\n".join(x for x, g in zip(found, gone) if not g))
    yield len(kept), [pa.array(kept, pa.string()), pa.array(lines, pa.int64()), pa.array(removed, pa.int64())]


def delete_repeats(docs: DataFrame, keep: list[str], min_words: int = 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The columns ``keep`` in a struct ``kept``, the ``text`` without runs of at least
    ``min_words`` words that occurred earlier, ``n_lines`` and ``n_removed``."""
    found = map_texts(docs, [row_key(id_col, text_col).alias("key")], text_col,
                      fields(windows=ArrayType(_WINDOW)), lambda: _windows(min_words))
    found = checkpointed(found.select(F.col("kept.key").alias("key"), F.inline("windows")))
    at = F.struct("key", "first")
    origins = (found.groupBy("window").agg(F.min(at).alias("origin"), F.max(at).alias("latest"))
               .where("origin < latest").drop("latest"))
    later = found.join(origins, "window").where(at > F.col("origin"))
    runs = (later.select("key.id", "key.hash", "first", "last").distinct().groupBy("id", "hash")
            .agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"),
                       row_key(id_col, text_col).alias("key"))
    rows = rows.select("row", "text", "key.id", "key.hash").join(runs, ["id", "hash"], "left")
    return map_texts(rows, ["row.*"], ["text", "runs"],
                     fields(text=StringType(), n_lines=LongType(), n_removed=LongType()), lambda: _delete)
