"""Extract the main text of web pages by removing boilerplate that repeats across pages of the same host.

Pages are parsed map-side and shuffled once into materialised single-host shards of bounded size. A suffix array over
each shard finds token runs shared by distinct pages, and blocks covered by those runs are dropped. Inside the main
content a run must occur on most of the host's pages, since articles quote and copy each other; outside, a few suffice.

All thresholds apply to the whole host. Each shard of a large host reports only the runs whose local frequency reaches
half of the lowest threshold. The unreported counts sum to less than half of that threshold, so the reports identify
the few candidate runs that can reach it, and those are then counted exactly (Cao and Wang 2004).
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    lit,
    nvl,
    nvl2,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from gristwork.llm.batches import (
    split_batches_by_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_strings,
)
from gristwork.llm.host_repeats import RepeatedRuns, TokenStream
from gristwork.llm.html_blocks import Block, Page, read_page
from gristwork.llm.records import (
    map_records,
    serialise,
    iter_records,
    deserialise,
    uncompressed_size,
)
from gristwork.llm.staging import (
    LARGE_ROW_WRITE_OPTIONS,
    materialise_lookup,
    stored,
    use_small_batches,
)
from gristwork.llm.url_filter import extract_host

# Each host is hash-partitioned into groups of about this many pages. Groups are split further by text size.
PAGES_PER_GROUP = 1000
# Minimum word fractions for classifying a block or page as mostly, or entirely, of one kind.
MOSTLY, WHOLLY = 0.5, 0.9
# The main content is the innermost element with this fraction of the page's non-template words.
MAIN_CONTENT_SHARE = 0.7
# A block inside an ``article`` element counts as template only if it occurs on at least this many pages.
MIN_PAGES_TO_OVERRIDE_MARKUP = 5
PARSED_PAGES_SCHEMA = "host long, page_id long, url string, stream binary, page binary, has_copies boolean"
# Each row is either a shard, with its distinct pages in ``data``, or a placeholder for a duplicate or empty page.
GROUPED_PAGES_SCHEMA = (
    "shard long, host long, is_part boolean, pages long, data binary, runs array<long>, counts array<long>, "
    "page_id long, url string, stream binary"
)
VERDICT_TYPE = "struct<is_template boolean, is_around boolean, recurs boolean>"
BLOCKS_SCHEMA = (
    "host long, shard long, block long, place string, words long, template long, "
    f"if_alike {VERDICT_TYPE}, unless_alike {VERDICT_TYPE}"
)


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts each page's non-boilerplate blocks, with whitespace collapsed, joined by newlines.

    A run of ``run_tokens`` tokens is template if it occurs on ``template_share`` of a host's distinct pages, and
    recurring at ``recurring_share``; both need at least two pages. Duplicate pages count once, and a near-duplicate
    keeps its content. Single-page hosts are classified by markup alone. Null html yields empty text, and pages without
    a host are treated as one host. Every row gets a result, however long or often duplicated. Empty input yields no
    rows, and other columns are ignored. Thresholds are inclusive. The result does not depend on ``shard_bytes``.
    """

    run_tokens: int = 6
    template_share: float = 0.6
    recurring_share: float = 0.01
    shard_bytes: int = 4 << 20

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and the extracted ``text`` for each input row."""
        use_small_batches(pages.sparkSession)
        grouped = stored(
            map_records(self._dealt(pages), self._gather, GROUPED_PAGES_SCHEMA),
            LARGE_ROW_WRITE_OPTIONS,
        )
        shards = grouped.where("shard IS NOT NULL").drop("page_id", "url", "stream")
        full_shards = shards.where("NOT is_part")
        partial_shards = shards.where("is_part")
        with_repeats = full_shards.unionByName(
            partial_shards.drop("pages", "runs", "counts").join(
                self._host_repeats(partial_shards), "host"
            )
        )
        boilerplate = _find_boilerplate_blocks(
            stored(with_repeats.mapInArrow(self._judge, BLOCKS_SCHEMA))
        )

        classified = shards.select("shard", "data").join(
            materialise_lookup(boilerplate), "shard", "left"
        )
        duplicate_texts = map_records(
            classified,
            lambda rows: _extract_page_texts(rows, only_copied=True),
            "stream binary, text string",
        )
        duplicates = grouped.where("shard IS NULL").join(
            materialise_lookup(duplicate_texts), "stream", "left"
        )
        originals = map_records(
            classified, _extract_page_texts, "page_id long, url string, text string"
        )
        return originals.unionByName(
            duplicates.select("page_id", "url", nvl("text", lit("")).alias("text"))
        )

    def _dealt(self, pages: DataFrame) -> DataFrame:
        """Parse pages and partition by ``group``, with duplicates adjacent. Rows without a ``page`` may go anywhere."""
        with_host = pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            col("html").cast("binary"),
        )
        with_host = with_host.withColumn("host", xxhash64(extract_host("url")))
        large_hosts = (
            with_host.groupBy("host")
            .agg(ceil(count("*") / PAGES_PER_GROUP).alias("groups"))
            .where("groups > 1")
        )
        parsed = with_host.mapInArrow(self._parse, PARSED_PAGES_SCHEMA).join(
            materialise_lookup(large_hosts), "host", "left"
        )
        group_key = nvl2(
            "page",
            xxhash64("host", pmod(xxhash64("stream"), "groups")),
            spark_partition_id(),
        )
        return (
            parsed.withColumn("group", group_key)
            .repartition("group")
            .sortWithinPartitions("group", "stream", "page")
        )

    def _parse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parse and hash pages into ``stream``. ``page`` is null for empty pages and later duplicates in a batch."""
        for batch in split_batches_by_bytes(batches, "html", self.shard_bytes):
            digests, payloads, digest_counts = [], [], Counter()
            for host, page in zip(
                batch["host"].to_pylist(), map(read_page, to_strings(batch["html"]))
            ):
                digests.append(_page_digest(host, page))
                digest_counts[digests[-1]] += 1
                is_first = page.blocks and digest_counts[digests[-1]] == 1
                payloads.append(
                    serialise((list(map(tuple, page.blocks)), *page[1:]))
                    if is_first
                    else None
                )
            parsed_columns = {
                "stream": digests,
                "page": pa.array(payloads, pa.binary()),
            }
            id_columns = {name: batch[name] for name in ("host", "page_id", "url")}
            yield pa.record_batch(
                id_columns
                | parsed_columns
                | {"has_copies": [digest_counts[digest] > 1 for digest in digests]}
            )

    def _gather(self, rows: Iterator[dict]) -> Iterator[dict]:
        """Pack distinct pages into shards with their repeated runs, passing duplicate and empty pages through."""
        for _, group in groupby(rows, itemgetter("group")):
            records, size, is_split = [], 0, False
            for row in group:
                if not row["page"]:
                    yield row
                elif records and records[-1]["stream"] == row["stream"]:
                    records[-1]["has_copies"] = True
                    yield row
                else:
                    if size >= self.shard_bytes:
                        yield self._shard(records, is_part=True)
                        records, size, is_split = [], 0, True
                    records.append(row | {"page": deserialise(row["page"])})
                    size += uncompressed_size(row["page"])
            if records:
                yield self._shard(records, is_split or records[0]["groups"] is not None)

    def _shard(self, records: list[dict], is_part: bool) -> dict:
        min_support = self._lowest_share * len(records)
        runs, counts = TokenStream(_pages(records), self.run_tokens).repeats(
            min_support / 2 if is_part else max(min_support, 2)
        )
        keys = {
            "shard": int.from_bytes(records[0]["stream"][:8], "little", signed=True),
            "host": records[0]["host"],
        }
        stats = {
            "is_part": is_part,
            "pages": len(records),
            "runs": runs,
            "counts": counts,
        }
        return keys | stats | {"data": serialise(records, level=3)}

    @property
    def _lowest_share(self) -> float:
        return min(self.template_share, self.recurring_share)

    def _host_repeats(self, partial_shards: DataFrame) -> DataFrame:
        """Return each multi-shard host's number of ``pages``, its frequent ``runs`` and their exact ``counts``."""
        page_counts = partial_shards.groupBy("host").agg(F.sum("pages").alias("pages"))
        host_lookup = materialise_lookup(page_counts)

        def find_frequent_runs(
            shard_counts: DataFrame, min_share: float, min_count: int
        ) -> DataFrame:
            exploded = shard_counts.selectExpr(
                "host", "inline(arrays_zip(runs, counts)) AS (run, count)"
            )
            totals = (
                exploded.groupBy("host", "run")
                .agg(F.sum("count").alias("count"))
                .join(host_lookup, "host")
            )
            frequent = totals.where(
                col("count") >= greatest(col("pages") * min_share, lit(min_count))
            )
            runs_by_host = frequent.groupBy("host").agg(
                collect_list(struct("run", "count")).alias("kept")
            )
            return runs_by_host.selectExpr(
                "host", "kept.run AS runs", "kept.count AS counts"
            )

        def count_candidate_runs(shards: Iterator[dict]) -> Iterator[dict]:
            for shard in shards:
                runs, counts = TokenStream(
                    _pages(deserialise(shard["data"])), self.run_tokens
                ).count(shard["runs"])
                yield {"host": shard["host"], "runs": runs, "counts": counts}

        candidates = materialise_lookup(
            find_frequent_runs(partial_shards, self._lowest_share / 2, 1).drop("counts")
        )
        with_candidates = partial_shards.select("host", "data").join(candidates, "host")
        exact_counts = map_records(
            with_candidates,
            count_candidate_runs,
            "host long, runs array<long>, counts array<long>",
        )
        return materialise_lookup(
            page_counts.join(
                find_frequent_runs(exact_counts, self._lowest_share, 2), "host", "left"
            )
        )

    def _judge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_records(batches):
            repeats = RepeatedRuns(shard["runs"], shard["counts"])
            block_columns = self._verdicts(
                _pages(deserialise(shard["data"])), shard["pages"], repeats
            )
            key_columns = {
                name: np.full(len(block_columns["block"]), shard[name])
                for name in ("host", "shard")
            }
            yield pa.record_batch(key_columns | block_columns)

    def _verdicts(
        self, pages: Sequence[Page], host_page_count: int, repeats: RepeatedRuns
    ) -> dict:
        """Classify each block for both cases, since a shard cannot tell if all its host's pages are near-duplicates."""
        support, token_offsets = TokenStream(pages, self.run_tokens).support(repeats)
        blocks = [block for page in pages for block in page.blocks]
        page_offsets = lengths_to_offsets([len(page.blocks) for page in pages])
        word_counts = np.diff(token_offsets)
        page_idx = offsets_to_segment_ids(page_offsets)
        is_marked = np.array([page.is_marked for page in pages])[page_idx]

        def count_covered_words(min_share: float, min_pages: int = 2) -> np.ndarray:
            return np.add.reduceat(
                support >= max(min_pages, min_share * host_page_count),
                token_offsets[:-1],
                dtype=np.int64,
            )

        repeated_words = count_covered_words(self.template_share)
        candidate_words = np.where(
            is_marked,
            count_covered_words(self.template_share, MIN_PAGES_TO_OVERRIDE_MARKUP),
            repeated_words,
        )
        is_near_duplicate = (
            np.bincount(page_idx, candidate_words)
            >= WHOLLY * np.bincount(page_idx, word_counts)
        )[page_idx]
        is_link_heavy = np.array([block.link_share >= MOSTLY for block in blocks])
        is_common = is_link_heavy | (
            count_covered_words(self.recurring_share) >= MOSTLY * word_counts
        )

        def classify_blocks(is_variant: np.ndarray) -> pa.Array:
            template_words = candidate_words * ~is_variant
            own_words = np.split(
                (word_counts - template_words) * ~is_link_heavy, page_offsets[1:-1]
            )
            is_outside_main = ~is_marked & ~np.concatenate(
                list(map(_in_main_content, pages, own_words))
            )
            fields = (
                template_words >= WHOLLY * word_counts,
                is_outside_main,
                is_outside_main & is_common,
            )
            return pa.StructArray.from_arrays(
                fields, ["is_template", "is_around", "recurs"]
            )

        default_flags = classify_blocks(is_near_duplicate & is_marked)
        return {
            "block": np.arange(len(blocks)),
            "place": [block.place for block in blocks],
            "words": word_counts,
            "template": repeated_words,
            "if_alike": (
                classify_blocks(is_near_duplicate)
                if (is_near_duplicate & ~is_marked).any()
                else default_flags
            ),
            "unless_alike": default_flags,
        }


def _pages(records: Sequence[dict]) -> list[Page]:
    return [
        Page(list(map(Block._make, blocks)), *rest)
        for blocks, *rest in map(itemgetter("page"), records)
    ]


def _extract_page_texts(
    shards: Iterator[dict], only_copied: bool = False
) -> Iterator[dict]:
    """Yield the pages of each shard, with ``text`` built from the blocks not listed in ``dropped``."""
    for shard in shards:
        dropped, block_offset = set(shard["dropped"].tolist()), 0
        for record in deserialise(shard["data"]):
            blocks = record["page"][0]
            if record["has_copies"] or not only_copied:
                block_texts = (
                    text
                    for block_idx, (text, *_) in enumerate(blocks, block_offset)
                    if block_idx not in dropped
                )
                yield record | {"text": "\n".join(block_texts)}
            block_offset += len(blocks)


def _find_boilerplate_blocks(blocks: DataFrame) -> DataFrame:
    """Return the ``dropped`` block indices for each ``shard`` that contains boilerplate."""
    near_duplicate_hosts = (
        blocks.groupBy("host")
        .agg((F.sum("template") >= WHOLLY * F.sum("words")).alias("alike"))
        .where("alike")
    )
    candidates = (
        blocks.join(materialise_lookup(near_duplicate_hosts), "host", "left")
        .withColumn("verdict", expr("IF(alike, if_alike, unless_alike)"))
        .select("host", "shard", "block", "place", "verdict.*")
        .where("is_template OR is_around")
    )
    # Also match by position, to catch one-off adverts in slots where the host usually has recurring text.
    is_slot = count_if("recurs") > MOSTLY * count_if("is_around")
    slots = materialise_lookup(
        candidates.groupBy("host", "place")
        .agg(is_slot.alias("is_slot"))
        .where("is_slot")
    )
    boilerplate = candidates.join(slots, ["host", "place"], "left").where(
        "is_template OR recurs OR is_slot"
    )
    return boilerplate.groupBy("shard").agg(collect_list("block").alias("dropped"))


def _in_main_content(page: Page, own_words: np.ndarray) -> np.ndarray:
    containers = np.array([block.container for block in page.blocks])
    subtree_words = np.bincount(containers, own_words, len(page.parents)).tolist()
    last_descendant = list(range(len(subtree_words)))
    for element in range(len(subtree_words) - 1, 0, -1):
        parent = page.parents[element]
        subtree_words[parent] += subtree_words[element]
        last_descendant[parent] = max(last_descendant[parent], last_descendant[element])
    main_element = max(
        element
        for element, word_count in enumerate(subtree_words)
        if word_count >= MAIN_CONTENT_SHARE * subtree_words[0]
    )
    return (
        (subtree_words[0] > 0)
        & (containers >= main_element)
        & (containers <= last_descendant[main_element])
    )


def _page_digest(host: int, page: Page) -> bytes:
    """Hash the host together with the text and position of each of the page's blocks."""
    parts = [str(host), *(part for block in page.blocks for part in block[:2])]
    return hashlib.blake2b(
        b"\xff".join(part.encode() for part in parts), digest_size=16
    ).digest()
