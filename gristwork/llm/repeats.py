"""Exact substring deduplication (Lee et al. 2022), using a distributed suffix sort partitioned by content.

A window is the first ``length`` bytes of a suffix. Its anchor (minimizer) is the shorter substring with the smallest
hash, so equal windows have the same anchor at the same offset, and adjacent windows usually share one. A segment is a
run of adjacent windows with the same anchor, so dozens of suffixes can be shuffled for little more than the size of one.

1. Set aside exact duplicate documents and shuffle only the anchor hashes. A window with a unique anchor cannot repeat.
2. Extract the remaining segments and deduplicate them, keeping the earliest occurrence.
3. Re-segment skewed anchors, such as those of a common line, using longer anchors.
4. Sort each anchor's suffixes. The first of equal suffixes is the original, and all other candidates are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from gristwork.llm.batches import (
    PrefixHashes,
    chunk_ranges_by_size,
    lengths_to_offsets,
    byte_lengths,
    interval_mask,
    flatten_bytes,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    to_binary,
    align_batches_to_groups,
)
from gristwork.llm.staging import fingerprint, materialise_lookup, stored
from gristwork.llm.suffix_sort import sort_suffixes
from gristwork.operators.arrays import to_lists

SLICE_BYTES = 1 << 17
OUTPUT_BYTES = 1 << 21
DOCUMENT_FIELD = "document struct<doc_id: long, content: long>"


@dataclass(frozen=True)
class Segments:
    """Parallel arrays with one entry per segment.

    ``row`` is the index of the source text, ``start`` the byte offset in that text, ``windows`` the number of windows,
    ``anchor`` the anchor hash, and ``lead`` the offset of the anchor within the segment.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int, anchor_length: int) -> Segments:
        """Group all windows of the texts into segments."""
        chunks = [np.zeros((5, 0), np.int64)]
        for chunk_start, chunk_end in chunk_ranges_by_size(
            byte_lengths(texts), SLICE_BYTES
        ):
            data, offsets = flatten_bytes(texts[chunk_start:chunk_end])
            if len(data) < length:
                continue
            hashes = PrefixHashes(data).sliding(anchor_length).view(np.int64)
            minimizers = _sliding_minimum(
                hashes >> 32 << 32 | np.arange(len(hashes)), length - anchor_length + 1
            )
            boundaries = np.concatenate(
                [
                    run_offsets(minimizers),
                    np.clip(
                        [offsets, offsets - length + 1], 0, len(minimizers)
                    ).ravel(),
                ]
            )
            boundaries.sort()
            starts = boundaries[:-1]
            window_counts = np.diff(boundaries)
            row_ids = (
                np.minimum(np.searchsorted(offsets, starts, "right"), len(offsets) - 1)
                - 1
            )
            is_valid = (window_counts > 0) & (starts + length <= offsets[row_ids + 1])
            row_ids = row_ids[is_valid]
            starts = starts[is_valid]
            window_counts = window_counts[is_valid]
            anchor_pos = minimizers[starts] & 0xFFFFFFFF
            chunks.append(
                [
                    chunk_start + row_ids,
                    starts - offsets[row_ids],
                    window_counts,
                    hashes[anchor_pos] + anchor_length,
                    anchor_pos - starts,
                ]
            )
        return cls(*np.concatenate(chunks, axis=1))


@dataclass(frozen=True)
class RepeatedSubstringRemover:
    """Removes every byte covered by a ``length``-byte substring that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Matches may overlap but
    never cross documents. Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Identical rows do not count as earlier than each other, so they all get the same result. Texts are
    never truncated, and empty input produces empty output.
    """

    length: int = 100
    crowded_segments: int = 256

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, UTF-8 size ``n_bytes``, maximal ``removed`` byte spans and ``kept`` bytes."""
        document_key = struct(
            col("doc_id").cast("long").alias("doc_id"),
            xxhash64("text").alias("content"),
        )
        texts = docs.select(document_key.alias("document"), col("text").cast("binary"))
        duplicate_docs = materialise_lookup(self._later_copies(texts))
        candidates = materialise_lookup(
            self._candidate_windows(texts.join(duplicate_docs, "document", "left_anti"))
        )
        duplicate_ranges = materialise_lookup(
            self._repeated_windows(texts, candidates).unionByName(duplicate_docs)
        )
        annotated = texts.join(duplicate_ranges, "document", "left").select(
            "document.doc_id", "text", "edges"
        )
        output_schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
        return annotated.mapInArrow(self._cut_out, output_schema)

    def _later_copies(self, texts: DataFrame) -> DataFrame:
        """Return each ``document`` that exactly duplicates an earlier one, with ``edges`` covering all its windows."""
        window_count = (F.length("text") - self.length + 1).alias("windows")
        fingerprints = stored(
            texts.select(
                "document", fingerprint("text").alias("copy"), window_count
            ).where("windows > 0")
        )
        groups = fingerprints.groupBy("copy").agg(
            F.min("document.doc_id").alias("first_id"), count("*").alias("rows")
        )
        duplicates = fingerprints.join(
            materialise_lookup(groups.where("rows > 1")), "copy"
        ).where("NOT document.doc_id <=> first_id")
        return duplicates.select(
            "document", array(lit(0), "windows").alias("edges")
        ).distinct()

    def _repeated_windows(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return each ``document``'s runs of duplicate windows as ``edges``: alternating start and end offsets."""
        candidate_runs = texts.join(candidates, "document").select(
            "document", "text", inline("runs")
        )
        run_text = substring(
            "text", col("start") + 1, col("end") - col("start") + self.length - 1
        )
        segments = self._settled_segments(
            candidate_runs.select("document", "start", run_text.alias("text"))
        )
        first_occurrences = (
            segments.repartition("anchor")
            .sortWithinPartitions(
                "anchor", isnull("document.doc_id"), "document", "start"
            )
            .mapInArrow(self._original_windows, f"{DOCUMENT_FIELD}, start int, end int")
        )
        # First occurrences are a subset of the candidates, so the endpoints with an odd count bound the set difference.
        runs = candidates.select("document", inline("runs")).unionByName(
            first_occurrences
        )
        edges = runs.select(
            "document", explode(array("start", "end")).alias("edge")
        ).repartition("document")
        edges = edges.groupBy("document", "edge").count().where("count % 2 = 1")
        return edges.groupBy("document").agg(
            sort_array(collect_list("edge")).alias("edges")
        )

    def _candidate_windows(self, texts: DataFrame) -> DataFrame:
        """Return each ``document``'s ``runs`` of windows whose anchor occurs more than once."""
        # Partition keys depend on which texts share a batch, so sort the input to keep task retries deterministic.
        sorted_texts = texts.sortWithinPartitions("document.content", "document.doc_id")
        anchors = sorted_texts.mapInArrow(
            self._anchors,
            "doc_id long, content long, start int, windows int, route long",
        )
        is_shared = count("*").over(Window.partitionBy("route")) > 1
        shared_anchors = anchors.withColumn("is_shared", is_shared).where(
            "is_shared OR windows < 0"
        )
        starts = collect_set("start")
        ends = collect_set(col("start") + F.abs("windows"))
        edges = (
            sort_array(array_except(*pair)) for pair in ((starts, ends), (ends, starts))
        )
        runs = zip_with(
            *edges, lambda start, end: struct(start.alias("start"), end.alias("end"))
        )
        return shared_anchors.groupBy(
            struct("doc_id", "content").alias("document")
        ).agg(runs.alias("runs"))

    def _settled_segments(self, candidate_runs: DataFrame) -> DataFrame:
        """Return distinct segments covering every window's first occurrence, with a bounded number per anchor."""
        segment_dfs = []
        earliest = F.min(struct(isnull("document.doc_id"), "document", "start")).alias(
            "first"
        )
        for anchor_length in self._anchor_lengths():
            extract_segments = partial(self._segments, anchor_length)
            segments = candidate_runs.mapInArrow(
                extract_segments,
                f"{DOCUMENT_FIELD}, start int, anchor long, lead int, text binary",
            )
            segments = segments.groupBy("anchor", "lead", "text").agg(earliest)
            segments = stored(
                segments.select(
                    "first.document", "first.start", "anchor", "lead", "text"
                )
            )
            if anchor_length == self.length:
                segment_dfs.append(segments)
                break
            skewed_anchors = materialise_lookup(
                segments.groupBy("anchor")
                .count()
                .where(col("count") > self.crowded_segments)
            )
            segment_dfs.append(segments.join(skewed_anchors, "anchor", "left_anti"))
            if skewed_anchors.isEmpty():
                break
            candidate_runs = segments.join(
                skewed_anchors, "anchor", "left_semi"
            ).select("document", "start", "text")
        return reduce(DataFrame.unionByName, segment_dfs)

    def _anchor_lengths(self) -> list[int]:
        return sorted(
            {max(1, self.length // 3), max(1, self.length * 5 // 6), self.length}
        )

    def _anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each segment's position and its partition key, ``route``.

        Only two segments per anchor and batch use the anchor as their key. The rest are salted to avoid skew, and
        flagged as shared by a negative ``windows`` count.
        """
        for batch in batches:
            segments = Segments.of(
                batch["text"], self.length, self._anchor_lengths()[0]
            )
            order = np.argsort(segments.anchor)
            salted_idx = order[2:][
                segments.anchor[order[2:]] == segments.anchor[order[:-2]]
            ]
            doc_id, content_hash = (
                field.take(segments.row) for field in batch["document"].flatten()
            )
            segments.anchor[salted_idx] += (
                content_hash.to_numpy()[salted_idx] + salted_idx
            )
            segments.windows[salted_idx] *= -1
            position_columns = {
                "start": segments.start.astype(np.int32),
                "windows": segments.windows.astype(np.int32),
            }
            yield pa.record_batch(
                {
                    "doc_id": doc_id,
                    "content": content_hash,
                    **position_columns,
                    "route": segments.anchor,
                }
            )

    def _segments(
        self, anchor_length: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            segments = Segments.of(batch["text"], self.length, anchor_length)
            sizes = segments.windows + self.length - 1
            for chunk in (
                slice(*chunk_range)
                for chunk_range in chunk_ranges_by_size(sizes, OUTPUT_BYTES)
            ):
                row_ids = segments.row[chunk]
                starts = segments.start[chunk]
                yield pa.record_batch(
                    {
                        "document": batch["document"].take(row_ids),
                        "start": (batch["start"].to_numpy()[row_ids] + starts).astype(
                            np.int32
                        ),
                        "anchor": segments.anchor[chunk],
                        "lead": segments.lead[chunk].astype(np.int32),
                        "text": to_binary(
                            data[
                                concat_ranges(offsets[row_ids] + starts, sizes[chunk])
                            ],
                            lengths_to_offsets(sizes[chunk]),
                        ),
                    }
                )

    def _original_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, group_offsets in align_batches_to_groups(batches, ["anchor"]):
            data, offsets = flatten_bytes(batch["text"])
            window_counts = np.diff(offsets) - self.length + 1
            suffixes = concat_ranges(offsets[:-1], window_counts)
            bucket_base = (
                offsets_to_segment_ids(group_offsets) * self.length
                + offsets[:-1]
                + batch["lead"].to_numpy()
            )
            bucket_ids = np.repeat(bucket_base, window_counts) - suffixes
            candidate_idx = np.flatnonzero(np.bincount(bucket_ids)[bucket_ids] > 1)
            candidate_idx = candidate_idx[
                np.argsort(bucket_ids[candidate_idx], kind="stable")
            ]
            order, is_duplicate = sort_suffixes(
                data,
                suffixes[candidate_idx],
                np.diff(run_offsets(bucket_ids[candidate_idx])),
                self.length,
            )

            first_occurrences = np.setdiff1d(
                suffixes, order[is_duplicate], assume_unique=True
            )
            row_ids = np.searchsorted(offsets, first_occurrences, "right") - 1
            run_bounds = run_offsets(
                row_ids, first_occurrences - np.arange(len(first_occurrences))
            )
            row_ids = row_ids[run_bounds[:-1]]
            starts = (
                first_occurrences[run_bounds[:-1]]
                - offsets[row_ids]
                + batch["start"].to_numpy()[row_ids]
            ).astype(np.int32)
            ends = starts + np.diff(run_bounds).astype(np.int32)
            yield pa.record_batch(
                {
                    "document": batch["document"].take(row_ids),
                    "start": starts,
                    "end": ends,
                }
            )

    def _cut_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            edges = batch["edges"].flatten().to_numpy()
            row_ids = batch["edges"].value_parent_indices().to_numpy()[::2]
            starts = edges[::2].astype(np.int64)
            ends = edges[1::2].astype(np.int64) + self.length - 1
            span_offsets = run_offsets(row_ids, np.cumsum(starts > np.roll(ends, 1)))
            row_ids = row_ids[span_offsets[:-1]]
            starts = starts[span_offsets[:-1]]
            ends = ends[span_offsets[1:] - 1]
            removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
            kept_bytes = data[
                ~interval_mask(
                    offsets[row_ids] + starts, offsets[row_ids] + ends, len(data)
                )
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "removed": to_lists(
                        removed_spans, np.bincount(row_ids, minlength=len(batch))
                    ),
                    "kept": to_binary(
                        kept_bytes,
                        offsets
                        - lengths_to_offsets(
                            np.bincount(row_ids, ends - starts, len(batch))
                        ),
                    ),
                }
            )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
