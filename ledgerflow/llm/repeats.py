"""Removal of byte strings that an earlier document already holds.

The method compares hashes at a sparse set of anchor positions. Ranking every
position of the corpus by its next 50 bytes would shuffle many times the
corpus, so ranks are taken only where they decide something:

1. In each 50-byte string the position with the smallest hash of its next 20
   bytes speaks for the string. Equal strings choose equal places, so
   comparing the chosen positions loses no match. One sort ranks them by those
   20 bytes; a rank that only one document has is unique, and its strings are
   done.
2. The same sort ranks the others by all bytes that their strings cover (50 to
   80). Where an earlier document has the same bytes, all of these strings repeat.
3. Positions left over share 20 bytes but not the whole neighbourhood, as at the
   edges of a copied passage. They are ranked once more, string by string, at
   the full 50 bytes.

Documents are ordered by ``doc_id``, null last; equal ids are not earlier than
each other. A null text is empty. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.bytes import buffer, grams, mix, slices, spans_hash, window_minima
from ledgerflow.llm.storage import saved

#: Bytes by which positions are first ranked.
FIRST_RANK = 20
#: ``shape`` holds the covered size times 256 plus the place of the ranked position; this place says "known to repeat".
_KNOWN = 255
#: Stands for a null id, after all others.
_NO_ID = (1 << 63) - 1

#: One document in so many is read first, to find ranks that very many places share.
_SAMPLED = 32

_RANKED = "rank long, around long, doc long, body int, start int, shape int, dealt int"
_FOUND = "rank long, doc long, body int, start int, shape int"


def _table(schema: list[tuple[str, pa.DataType]], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, schema)], [n for n, _ in schema])


_RANKED_ARROW = [("rank", pa.int64()), ("around", pa.int64()), ("doc", pa.int64()), ("body", pa.int32()),
                 ("start", pa.int32()), ("shape", pa.int32()), ("dealt", pa.int32())]
_FOUND_ARROW = [f for f in _RANKED_ARROW if f[0] not in ("around", "dealt")]


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _joined(row: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans in the order of their rows and beginnings, with those that touch made one."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (begin[1:] > stop[:-1])
    head = np.flatnonzero(new)
    return row[head], begin[head], stop[np.append(head[1:], len(row)) - 1]


def _anywhere(doc: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A rank for places that are known to repeat, which spreads them over all tasks."""
    return mix(doc.view(np.uint64) + begin.astype(np.uint64)).view(np.int64)


def _choose(length: int, common: np.ndarray):
    """Chosen positions of each document, with the hash of all bytes that their strings cover.

    ``dealt`` divides the places of a rank in ``common`` by that hash, and is 0 for others.
    """
    width = length - FIRST_RANK + 1

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = buffer(batch.column("text"))
            if len(data) < length:
                continue
            docs, bodies = (batch.column(c).to_numpy() for c in ("doc", "body"))
            first = grams(data, FIRST_RANK)
            chosen = window_minima(mix(first), width)
            ends = np.repeat(offsets[1:], np.diff(offsets))[: len(chosen)]
            starts = np.flatnonzero(np.arange(len(chosen)) + length <= ends)
            if not len(starts):
                continue
            chosen = chosen[starts]
            new = np.flatnonzero(_runs(chosen))
            last = np.append(new[1:], len(chosen)) - 1
            begin, stop, at = starts[new], starts[last] + length, chosen[new]
            row = np.searchsorted(offsets, begin, side="right") - 1
            doc, body, rank = docs[row], bodies[row], first[at].view(np.int64)
            shape = (stop - begin) * 256 + at - begin
            around = mix(spans_hash(data, begin, stop) + shape.astype(np.uint64)).view(np.int64)
            dealt = np.where(np.isin(rank, common), around >> 32, 0)

            # Copies within this slice are settled here, so a passage that very many documents share sends one row.
            order = np.lexsort((doc, around, rank))
            new = _runs(rank[order], around[order])
            earliest = doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
            known = np.zeros(len(doc), bool)
            known[order] = doc[order] > earliest
            yield _table(_RANKED_ARROW, *(c[~known] for c in (rank, around, doc, body, begin - offsets[row], shape, dealt)))
            if known.any():
                row, begin, stop = _joined(row[known], begin[known], stop[known])
                none = np.zeros(len(row), np.int32)
                yield _table(_RANKED_ARROW, _anywhere(docs[row], begin), none, docs[row], bodies[row], begin - offsets[row],
                             (stop - begin) * 256 + _KNOWN, none)

    return choose


def _by_rank(batches: Iterator[pa.RecordBatch], chunk: int) -> Iterator[tuple[pa.Table, bool, bool]]:
    """Sorted rows in chunks of complete ranks, each with whether its first rank goes on from the chunk before and
    its last rank goes on after it. Only a rank with very many rows is ever divided."""
    held, rows, continued = [], 0, False
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < chunk:
            continue
        table = pa.Table.from_batches(held)
        rank = table.column("rank").to_numpy()
        cut = int(np.searchsorted(rank, rank[-1]))
        if cut:
            yield table.slice(0, cut), continued, False
            table, continued = table.slice(cut), False
        if table.num_rows >= chunk:
            yield table, continued, True
            table, continued = table.slice(0, 0), True
        held, rows = table.to_batches(), table.num_rows
    if rows:
        yield pa.Table.from_batches(held), continued, False


def _compare(chunk: int, common: np.ndarray):
    """From rows sorted by rank, surroundings and document: those that repeat, and those to compare further."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for table, continued, goes_on in _by_rank(batches, chunk):
            rank, around, doc, body, start, shape = (table.column(c).to_numpy() for c, _ in _RANKED_ARROW[:-1])
            new_rank, new = _runs(rank), _runs(rank, around)
            heads = np.flatnonzero(new)
            earliest = doc[heads]
            if continued and before[:2] == (rank[0], around[0]):
                earliest[0] = before[2]
            before = rank[-1], around[-1], earliest[-1]
            repeats = doc > earliest[np.cumsum(new) - 1]
            groups = np.flatnonzero(new_rank)
            shared = (np.add.reduceat(new.astype(np.int64), groups) > 1) & (
                np.minimum.reduceat(doc, groups) < np.maximum.reduceat(doc, groups))
            shared |= np.isin(rank[groups], common)  # its other places may be in other tasks
            shared[0] |= continued
            shared[-1] |= goes_on
            known = (shape & 255) == _KNOWN
            unsettled = shared[np.cumsum(new_rank) - 1] & ~repeats & ~known
            shape = np.where(repeats, shape | _KNOWN, shape)
            out = repeats | known | unsettled
            rank = np.where(unsettled, rank, 0)
            yield _table(_FOUND_ARROW, *(c[out] for c in (rank, doc, body, start, shape)))

    return compare


def _surroundings(length: int, common: np.ndarray):
    """The bytes around each unsettled position of a document.

    For a rank in ``common`` each string goes alone, with a rank of its own, so
    that tasks share them. Of equal ones here only the earliest document's are sent.
    """
    schema = [*_FOUND_ARROW, ("bytes", pa.binary())]

    def strings(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        _, doc, body, start, _ = (np.array(c) for c in list(zip(*rows))[:5])
        joined = b"".join(r[5] for r in rows)
        size = np.array([len(r[5]) for r in rows])
        count = size - length + 1
        row = np.repeat(np.arange(len(rows)), count)
        step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        place = np.repeat(np.cumsum(size) - size, count) + step
        rank, doc, body, begin = mix(grams(np.frombuffer(joined, np.uint8), length)[place]).view(np.int64), doc[row], body[row], start[row] + step
        order = np.lexsort((begin, body, doc, rank))
        new = _runs(rank[order])
        earliest = doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        sent = order[doc[order] == earliest]
        yield _table(schema, rank[sent], doc[sent], body[sent], begin[sent], np.full(len(sent), length * 256),
                     [joined[i : i + length] for i in place[sent].tolist()])
        known = order[doc[order] > earliest]
        if len(known):
            known = known[np.lexsort((begin[known], body[known], doc[known]))]
            doc, body, begin = doc[known], body[known], begin[known]
            which = np.cumsum(_runs(doc, body)) - 1
            texts = np.flatnonzero(_runs(which))
            which, begin, stop = _joined(which, begin, begin + length)
            doc, body = doc[texts][which], body[texts][which]
            yield _table(schema, _anywhere(doc, begin), doc, body, begin, (stop - begin) * 256 + _KNOWN, [b""] * len(doc))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc, body, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc", "body", "text", "places"))):
                data = text.encode()
                rows += [(p["rank"], doc, body, p["start"], p["shape"], data[p["start"] : p["start"] + (p["shape"] >> 8)])
                         for p in places]
            divided = np.isin(np.array([r[0] for r in rows]), common).tolist() if len(common) else [False] * len(rows)
            whole = [r for r, d in zip(rows, divided) if not d]
            if whole:
                yield _table(schema, *zip(*whole))
            if any(divided):
                yield from strings([r for r, d in zip(rows, divided) if d])

    return run


def _compare_strings(length: int, chunk: int):
    """From surroundings sorted by rank and document: the strings that an earlier document has."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for table, continued, goes_on in _by_rank(batches, chunk):
            known = (table.column("shape").to_numpy() & 255) == _KNOWN
            if known.any():
                yield _table(_FOUND_ARROW, *(table.column(c).to_numpy()[known] for c, _ in _FOUND_ARROW))
                table = table.filter(pa.array(~known))
                if not table.num_rows:
                    continue
            rank, doc, body, start, shape = (table.column(c).to_numpy() for c, _ in _FOUND_ARROW)
            data, offsets = buffer(table.column("bytes").combine_chunks())
            hashes = grams(data, length)
            count = (shape >> 8) - length + 1
            row = np.repeat(np.arange(len(doc)), count)
            step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            string = mix(hashes[offsets[row] + step] + rank[row].view(np.uint64))
            strings, docs = string, doc[row]
            if continued:
                strings, docs = np.concatenate([seen[0], strings]), np.concatenate([seen[1], docs])
            order = np.lexsort((docs, strings))
            heads = order[_runs(strings[order])]
            known, earliest = strings[heads], docs[heads]
            if goes_on:
                last = np.isin(known, string[rank[row] == rank[-1]]) | (continued and rank[0] == rank[-1])
                seen = known[last], earliest[last]
            repeats = docs[len(docs) - len(row) :] > earliest[np.searchsorted(known, string)]
            row, step = row[repeats], step[repeats]
            if len(row):
                head = np.flatnonzero(_runs(row, step - np.arange(len(step))))
                tail = np.append(head[1:], len(row)) - 1
                row, first, size = row[head], step[head], step[tail] - step[head] + length
                yield _table(_FOUND_ARROW, rank[row], doc[row], body[row], start[row] + first, size * 256 + _KNOWN)

    return compare


def _kept(batch: pa.RecordBatch) -> list[tuple[int, int, int, bytes]]:
    """Of each document: bytes, removed bytes, removed runs, and what is left."""
    rows = []
    for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
        data, kept, last, removed, spans = text.encode(), [], 0, 0, 0
        for start, size in sorted((p["start"], p["shape"] >> 8) for p in places or ()):
            if start > last or not spans:
                kept.append(data[last:start])
                spans += 1
                last = start
            if start + size > last:
                removed += start + size - last
                last = start + size
        kept.append(data[last:])
        rows.append((len(data), removed, spans, b"".join(kept)))
    return rows


def _common_ranks(texts: DataFrame, length: int, partitions: int) -> np.ndarray:
    """Ranks that hold so many places that their task would take much longer than others; at most four for each task.

    They come from a sample of the documents. They decide which task compares a place, not what it finds.
    """
    some = texts.select("doc", "body", "text").where(F.pmod(F.xxhash64("doc", "body"), F.lit(_SAMPLED)) == 0)
    places = some.mapInArrow(_choose(length, np.zeros(0, np.int64)), _RANKED).where(F.col("shape").bitwiseAND(255) != _KNOWN)
    counts = saved(places.groupBy("rank").count(), "rank-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    found = counts.where(F.col("count") > max(8, total / (4 * partitions))).select("rank").toArrow()
    return found["rank"].to_numpy()


def _with_repeats(docs: DataFrame, length: int, chunk: int, *others: Column) -> DataFrame:
    """Each document as ``doc, body, text`` with the places of its repeated bytes, and other columns."""
    if not 2 * FIRST_RANK <= length <= 200:
        raise ValueError("length must be from 40 to 200")
    text = F.coalesce("text", F.lit(""))
    # An id alone may stand for several texts, so a hash of the text goes with it.
    texts = docs.select(
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), F.hash(text).alias("body"), text.alias("text"), *others
    )
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = _common_ranks(texts, length, partitions)
    ranked = texts.select("doc", "body", "text").mapInArrow(_choose(length, common), _RANKED)
    found = (
        ranked.repartition(partitions, "rank", "dealt").sortWithinPartitions("rank", "around", "doc")
        .mapInArrow(_compare(chunk, common), _FOUND)
    )
    found = saved(found, "repeats")
    settled = F.col("shape").bitwiseAND(255) == _KNOWN
    places = F.collect_list(F.struct("rank", "start", "shape")).alias("places")
    unsettled = found.where(~settled).groupBy("doc", "body").agg(places)
    # Both joins with the texts use the same columns, so Spark shuffles the texts once for the two.
    edges = (
        texts.join(unsettled, ["doc", "body"])
        .mapInArrow(_surroundings(length, common), _FOUND + ", bytes binary")
        .repartition(partitions, "rank")
        .sortWithinPartitions("rank", "doc")
        .mapInArrow(_compare_strings(length, chunk), _FOUND)
    )
    repeats = found.where(settled).unionByName(edges).groupBy("doc", "body").agg(places)
    return texts.join(repeats, ["doc", "body"], "left")


def remove_repeats(docs: DataFrame, length: int = 50, chunk: int = 200_000) -> DataFrame:
    """Each document without the bytes of any ``length``-byte string that also starts in an earlier document.

    Strings are judged on the input, not on what is left, and never cross
    documents. Returns ``doc_id``, ``n_bytes`` (before), ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (binary: a cut can fall inside a
    character). Repeated rows give repeated results. ``length`` is 40 to 200; a task
    compares about ``chunk`` sorted rows at a time.
    """
    schema = [("doc", pa.int64()), *[(n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")], ("kept", pa.binary())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _table(schema, batch.column("doc"), *zip(*_kept(batch)))

    cut_texts = _with_repeats(docs, length, chunk).mapInArrow(cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut_texts.select(F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def cut_repeats(docs: DataFrame, length: int = 50, chunk: int = 200_000) -> DataFrame:
    """The rows of ``docs`` without repeated passages, with the same columns.

    A character that a cut divides is dropped, and ``n_chars`` becomes the
    length of a shortened text. A document that repeats as a whole goes; null
    and empty texts stay.
    """
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shorter = [kept.decode(errors="ignore") if removed else None for _, removed, _, kept in _kept(batch)]
            old = dict(zip(columns, batch.column("row").flatten()))
            texts = zip(shorter, old["text"].to_pylist(), batch.column("text").to_pylist())
            old["text"] = pa.array([None if null else text if new is None else new for new, null, text in texts], pa.string())
            if "n_chars" in old:
                sizes = [size if new is None else len(new) for new, size in zip(shorter, old["n_chars"].to_pylist())]
                old["n_chars"] = pa.array(sizes, old["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(old.values()), columns).filter(pa.array([text != "" for text in shorter]))

    # The text travels once, beside the row; a null one is told by the row's flag.
    row = F.struct(*[(F.col("text").isNull() if c == "text" else F.col(f"`{c}`")).alias(c) for c in columns])
    return _with_repeats(docs, length, chunk, row.alias("row")).mapInArrow(cut, docs.schema)
