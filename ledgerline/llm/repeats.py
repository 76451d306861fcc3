"""Removing long passages that occur more than once, with a family of suffix indexes.

Sorting whole suffixes would move hundreds of bytes for every position of the
corpus, so a suffix is known here by a key: its first three bytes and a hash of the
160 that follow, taken only at anchors, places that the text itself selects (see
`suffixes`). Documents come in batches. The sorted keys of a batch are matched with
each level of the family and become a level of their own; levels of equal size
merge, so a key is rewritten only as often as the family doubles.

Anchors whose suffix occurs again are then resolved to single bytes: where all
long strings around an anchor repeat together, one comparison settles them; only
at the ends of repeated passages are strings compared one by one. Every step
groups by content and splits crowded groups, so a passage that a third of all
documents share is handled by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.membership import join_groups, likely, marked
from ledgerline.llm.store import saved
from ledgerline.llm.suffixes import CORE, LONG, Hashes, anchors, pieces
from ledgerline.llm.words import slices, text_bytes

BATCHES = 4
#: Different surroundings of an anchor that are compared in one group.
GROUP_ROWS = 20_000

_U = np.uint64
_SAMPLED = "doc_id long, place int, first int, last int, suffix long, around long"


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each text: place, first and last long string it stands for, and the hashes to match by."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            ids = part.column("doc_id")
            for low, high, starts in pieces(offsets):
                hashes, place, first, last = anchors(data[low:high], starts - low)
                if len(place) == 0:
                    continue
                head = (data[low + place].astype(np.uint64) << _U(16)) | (data[low + place + 1].astype(np.uint64) << _U(8)) | data[low + place + 2]
                suffix = (head << _U(40)) | (hashes.of(place, place + CORE) >> _U(24))
                around = hashes.of(first, last + LONG) + (place - first).astype(np.uint64)
                row = np.searchsorted(offsets, low + first, side="right") - 1
                shift = low - offsets[row]
                spots = [pa.array((x + shift).astype(np.int32)) for x in (place, first, last)]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row)), *spots, pa.array(suffix.view(np.int64)), pa.array(around.view(np.int64))],
                    ["doc_id", "place", "first", "last", "suffix", "around"],
                )


class SuffixFamily:
    """Levels of sorted suffixes whose sizes grow geometrically."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []

    @staticmethod
    def _sorted(suffixes: DataFrame) -> DataFrame:
        return saved(suffixes.repartitionByRange("suffix").sortWithinPartitions("suffix"), "level")

    def add(self, suffixes: DataFrame) -> list[DataFrame]:
        """Add a batch (column `suffix`) and return those of its suffixes that occur again, there or in a level."""
        run = self._sorted(suffixes.groupBy("suffix").agg((F.count("*") > 1).alias("again")))
        matches = [run.where("again").select("suffix")]
        matches += [run.join(level, "suffix", "left_semi").select("suffix") for _, level in self.levels]
        size, run = 1, run.select("suffix")
        while self.levels and self.levels[-1][0] == size:
            _, level = self.levels.pop()
            size, run = 2 * size, self._sorted(run.unionByName(level).distinct())
        self.levels.append((size, run))
        return matches


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each long string around the chosen anchors, dealt to the parts of their group."""
    for batch in batches:
        for rows in slices(batch, "text"):
            data, offsets = text_bytes(rows.column("text"))
            out = []
            for k, (doc, chosen) in enumerate(zip(rows.column("doc_id").to_pylist(), rows.column("chosen").to_pylist())):
                text = data[offsets[k] : offsets[k + 1]]
                for x in chosen:
                    own = Hashes(text[x["first"] : x["last"] + LONG]).every(LONG)
                    part = (own >> _U(32)) % _U(x["parts"])
                    for p in np.unique(part):
                        at = np.flatnonzero(part == p)
                        places = None if x["parts"] == 1 else (at + x["first"]).astype(np.int32)
                        out.append((x["suffix"], int(p), doc, x["first"], places, own[at].view(np.int64)))
            if out:
                columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64())))]
                yield pa.RecordBatch.from_arrays(columns, ["suffix", "part", "doc_id", "first", "places", "strings"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Rows sorted by `suffix` and `part` in runs of whole groups; only an unfinished group is kept from batch to batch."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = np.stack([batch.column("suffix").to_numpy(), batch.column("part").to_numpy().astype(np.int64)])
        changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        if waiting and (waiting[-1].column("suffix")[-1].as_py(), waiting[-1].column("part")[-1].as_py()) != tuple(keys[:, 0].tolist()):
            yield waiting
            waiting = []
        last = int(changes[-1]) if len(changes) else 0
        if last:
            yield [*waiting, batch.slice(0, last)]
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield waiting


def _again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of long strings that occur again within their group."""
    for rows in _groups(batches):
        yield from _repeated(rows)


def _repeated(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, places, strings = [], [], []
    for batch in batches:
        sizes = batch.column("strings").value_lengths().to_numpy()
        key = batch.column("suffix").to_numpy().view(np.uint64)
        strings.append(batch.column("strings").flatten().to_numpy().view(np.uint64) ^ np.repeat(key, sizes))
        docs.append(np.repeat(batch.column("doc_id").to_numpy(), sizes))
        plain = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(batch.column("first").to_numpy(), sizes)
        listed = np.repeat(pa.compute.is_valid(batch.column("places")).to_numpy(zero_copy_only=False), sizes)
        plain[listed] = batch.column("places").flatten().to_numpy()
        places.append(plain)
    docs, places, strings = map(np.concatenate, (docs, places, strings))
    by = np.argsort(strings)
    same = strings[by][1:] == strings[by][:-1]
    again = np.zeros(len(by), bool)
    again[by[1:][same]] = again[by[:-1][same]] = True
    docs, places = docs[again], places[again]
    if len(docs):
        new = np.flatnonzero(np.concatenate([[True], (np.diff(docs) != 0) | (np.diff(places) != 1)]))
        last = np.append(new[1:], len(docs)) - 1
        columns = [pa.array(docs[new]), pa.array(places[new].astype(np.int32)), pa.array(places[last].astype(np.int32))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first", "last"])


def _remove(keep_text: bool):
    """Cut the spans out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                data, offsets = text_bytes(rows.column("text"))
                out = []
                for k in range(rows.num_rows):
                    text, spans = data[offsets[k] : offsets[k + 1]], rows.column("spans")[k].as_py() or []
                    removed = runs = 0
                    if spans:
                        edges = np.zeros(len(text) + 1, np.int32)
                        np.add.at(edges, [x["first"] for x in spans], 1)
                        np.add.at(edges, [x["last"] + LONG for x in spans], -1)
                        gone = np.cumsum(edges[:-1]) > 0
                        removed, runs = int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum())
                        text = text[~gone]
                    raw = text.tobytes()
                    out.append((offsets[k + 1] - offsets[k], removed, runs, hashlib.sha256(raw).hexdigest(), raw.decode(errors="replace") if keep_text else None))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
                columns = [pa.array(x, t) for x, t in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
                )

    return run


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Runs of long strings that start elsewhere too: `doc_id` and the byte offsets `first` and `last` where they start."""
    sampled = saved(texts.mapInArrow(_sample, _SAMPLED), "suffixes")
    family, matches = SuffixFamily(), None
    for batch in range(BATCHES):
        new = sampled.where(F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)) == batch).select("suffix")
        for found in family.add(new):
            matches = found if matches is None else matches.unionByName(found)
    matches = saved(matches.distinct(), "matches")
    hits = saved(sampled.join(matches, "suffix"), "hits")

    one = [F.min_by(x, "doc_id").alias(x) for x in ("first", "last")]
    classes = saved(hits.groupBy("suffix", "around").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), *one), "classes")
    whole = classes.where("copies > 1").select("suffix", "around", "copies")
    known = join_groups(hits, whole, ["suffix", "around"], "copies").select("doc_id", "first", "last")
    mixed_ = saved(classes.groupBy("suffix").agg(F.count("*").alias("classes")).where("classes > 1"), "mixed")
    parts = F.ceil(F.col("classes") / GROUP_ROWS).cast("int").alias("parts")
    chosen = classes.join(mixed_, "suffix").select("doc_id", F.struct("suffix", "first", "last", parts).alias("x"))
    chosen = saved(chosen.groupBy("doc_id").agg(F.collect_list("x").alias("chosen")), "chosen")
    near = likely(texts, chosen).join(chosen, "doc_id")
    kind = "suffix long, part int, doc_id long, first int, places array<int>, strings array<long>"
    strings = near.mapInArrow(_strings, kind).repartition("suffix", "part").sortWithinPartitions("suffix", "part")
    return known.unionByName(strings.mapInArrow(_again, "doc_id long, first int, last int"))


def remove_repeats(documents: DataFrame, keep_text: bool = True) -> DataFrame:
    """Remove every byte covered by a 400-byte string that also starts anywhere else in the corpus.

    `documents` needs `doc_id` (unique integers) and `text`; other columns are
    ignored and null texts count as empty. Rows without a doc_id stay as they are:
    nothing is cut from them, and they make no passage a repeated one. All occurrences go, the first
    included. Returns `doc_id`, `n_bytes`, `n_removed`, `n_spans` (removed runs),
    `kept_sha256` and, with `keep_text`, `kept_text`; a character that is cut
    through becomes a replacement sign there.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    spans = repeated_spans(texts.where("doc_id is not null")).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    spans = saved(spans, "spans")
    kind = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    split = marked(texts, spans)
    cut = split.where("may_match").join(spans, "doc_id", "left")
    clean = split.where("not may_match").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    cut, clean = (x.select("doc_id", "text", "spans").mapInArrow(_remove(keep_text), kind) for x in (cut, clean))
    out = cut.unionByName(clean)
    return out if keep_text else out.drop("kept_text")
