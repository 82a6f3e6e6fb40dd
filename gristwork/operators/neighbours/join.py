"""Distributed k-nearest-neighbour join.

A small candidate pool is broadcast to tasks that each process a partition of the queries. A larger pool is spatially
partitioned into shards of bounded size. Each query first searches its nearest shard to get a search radius; shards
whose lower bound exceeds that radius are pruned (Lu et al. 2012). The remaining shards are visited nearest first, in
rounds of increasing size. A shard returns only neighbours within the radius, which is tightened from the merged
results after each round. Queries are deduplicated and shuffled once for all metrics and ``needs``, and shards are
sized by the broadcast threshold.

An approximate search is an exact search restricted to the cells nearest to each query. The cells depend only on the
pool, so the size thresholds affect how rows are distributed but never which neighbours are returned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, pairwise, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from gristwork.functions.sql import literal
from gristwork.operators.arrays import (
    apply_model,
    from_matrix,
    release_memory,
    to_lists,
    to_matrix,
    make_broadcast_udf,
)
from gristwork.operators.columns import union_by_name
from gristwork.operators.joins import SALT_COLUMN, LookupTable, salt_hot_keys
from gristwork.operators.neighbours.atlas import (
    MAX_CELLS,
    PartitionIndex,
    CellPartitioner,
    TreePartitionIndex,
    TreePartitioner,
    get_sample_size,
    get_tree_sample_size,
)
from gristwork.operators.neighbours.boxes import is_tree_suitable
from gristwork.operators.neighbours.cells import VoronoiCells
from gristwork.operators.neighbours.distances import (
    EUCLIDEAN,
    METRICS,
    MAX_NARROW_DIMENSIONS,
    PARTIAL_EUCLIDEAN,
    TIE_TOLERANCE,
)
from gristwork.operators.neighbours.shard import CellShard, TreeShard
from gristwork.operators.neighbours.shortlists import (
    NeighbourRequests,
    merge_neighbour_results,
)
from gristwork.operators.neighbours.strip import ShardLayout
from gristwork.runtime import (
    get_broadcast_threshold,
    run_concurrently,
    get_group_split_threshold,
    materialize,
    compute_partition_count,
)

QUERIES_PER_TASK = 50_000
# Maximum number of shards a query visits in each round. The last value applies to all later rounds.
VISITS_PER_ROUND = (4, 32, 256, 1024)
# Matches Spark's default Arrow batch size, so that no small leftover batch has to scan every cell again.
_QUERIES_PER_BATCH = 10_000
_LISTS_PER_BATCH = 2 * _QUERIES_PER_BATCH
_ROUTING_BATCH_SIZE = 512
_PART_VISITS_PER_BATCH = 1 << 24
_QUERY_COLUMNS = ("vector", "needs", "probes")
_SEARCH_INPUTS = (*_QUERY_COLUMNS, "radii")
_NEIGHBOURS_TYPE = "array<struct<distance: double, id: bigint, label: bigint>>"


class SearchSizes(NamedTuple):
    """Row counts of the queries and the pool, and the vector dimensionality."""

    queries: int
    pool: int
    width: int


def nearest_neighbours(
    queries: DataFrame,
    pool: DataFrame,
    k: int,
    metrics: Sequence[str] = (EUCLIDEAN,),
    recall: float | None = None,
    needs: Column | None = None,
    offers: Column | None = None,
    sizes: SearchSizes | None = None,
    trial_queries: int = 300,
) -> DataFrame:
    """Find the ``k`` nearest rows of ``pool`` (``id``, ``label``, ``vector``) for the ``vector`` of each query.

    Returns one row per query and ``metric``, with the query's other columns and ``neighbours``: an array of
    ``distance``, ``id`` and ``label`` sorted by distance, with ties broken by the smaller id. The search is exact
    unless a target ``recall`` is given, in which case it probes the fewest cells that reach that recall on a sample of
    ``trial_queries`` queries. Pass ``sizes``, if known, to skip counting the rows.

    An exact search can filter the eligible neighbours. ``offers`` is an array of boolean flags for each pool row, and
    ``needs`` is an array of indexes into those flags for each query. Each query is searched once and produces one row
    per ``need``, holding the nearest pool rows that have that flag set.
    """
    if unknown_metrics := set(metrics) - {*METRICS, PARTIAL_EUCLIDEAN}:
        raise ValueError(f"Unknown metrics: {', '.join(sorted(unknown_metrics))}")
    if (needs is None) != (offers is None) or recall is not None and needs is not None:
        raise ValueError("Needs and offers go together, and only with an exact search")
    spark = queries.sparkSession
    typed_columns = map(
        expr,
        [
            "bigint(id) AS id",
            "bigint(label) AS label",
            "CAST(vector AS array<double>) AS vector",
        ],
    )
    pool = (
        pool.select(*typed_columns)
        if offers is None
        else pool.select(*typed_columns, offers.alias("offers"))
    )
    if sizes is None:
        get_pool_sizes = pool.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 0)"
        ).first
        num_queries, pool_sizes = run_concurrently(spark, queries.count, get_pool_sizes)
        sizes = SearchSizes(num_queries, *pool_sizes)
    max_broadcast_rows = get_broadcast_threshold(spark) // ((sizes.width + 2) * 8)
    shard_rows = max(max_broadcast_rows, get_group_split_threshold(spark))
    is_exact = recall is None or not sizes.pool

    pool = _limit_duplicate_vectors(pool, k)
    if sizes.pool <= max_broadcast_rows and is_exact:
        search = _BroadcastSearch(pool, k, metrics, None)
    else:
        pool = materialize(pool)
        cell_rows = shard_rows if is_exact else 2 * math.isqrt(sizes.pool)
        partitioner = _fit_partitioner(
            pool,
            shard_rows,
            cell_rows,
            may_use_tree=is_exact and sizes.width <= MAX_NARROW_DIMENSIONS,
        )
        if sizes.pool <= max_broadcast_rows:
            search = _BroadcastSearch(pool, k, metrics, partitioner.cells)
        elif is_exact:
            search = _CellSearch(pool, k, metrics, partitioner, shard_rows)
        else:
            search = _ProbeSearch(pool, k, metrics, partitioner.cells, shard_rows)
    query_df = queries.withColumns(
        {"needs": lit([0])} if needs is None else {"needs": needs, "need": needs}
    )
    num_probes = (
        MAX_CELLS
        if is_exact
        else _calibrate_probe_count(
            search, query_df, len(partitioner.cuts), recall, trial_queries
        )
    )
    results_df = search(query_df.withColumn("probes", lit(num_probes)), sizes.queries)
    neighbours_df = results_df.select(
        "*", posexplode("found").alias("list_no", "neighbours")
    )
    neighbours_df = neighbours_df.withColumn(
        "metric", expr(f"{literal(metrics)}[list_no % {len(metrics)}]")
    )
    if needs is not None:
        neighbours_df = neighbours_df.withColumn(
            "need", expr(f"need[int(list_no div {len(metrics)})]")
        )
    return neighbours_df.drop("found", "list_no")


def nearest_others(
    points: DataFrame, k: int, metrics: Sequence[str] = (EUCLIDEAN,)
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours, excluding itself. Duplicate vectors with other ids are included."""
    neighbours_df = nearest_neighbours(points, points, k + 1, metrics)
    return neighbours_df.withColumn(
        "neighbours",
        expr(f"slice(filter(neighbours, other -> other.id <> id), 1, {k})"),
    )


def _limit_duplicate_vectors(pool: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest ids per duplicate vector, as no others can be neighbours. Spark limits before the shuffle."""
    # Leading with a hash lets the sort distinguish vectors without comparing them element by element.
    duplicates_window = Window.partitionBy(
        xxhash64("vector"), *pool.drop("id", "label").columns
    )
    row_number = F.row_number().over(duplicates_window.orderBy("id"))
    return pool.withColumn("place", row_number).where(col("place") <= k).drop("place")


def _fit_partitioner(
    pool: DataFrame, shard_rows: int, cell_rows: int, may_use_tree: bool
) -> CellPartitioner:
    """Fit a partitioner with up to about ``cell_rows`` rows per cell, on a bounded sample determined only by the ids."""
    num_rows = pool.count()
    cell_sample_size = get_sample_size(num_rows, cell_rows)
    tree_sample_size = get_tree_sample_size(num_rows, shard_rows) if may_use_tree else 0
    sample = (
        pool.orderBy(xxhash64("id"), "id")
        .limit(max(cell_sample_size, tree_sample_size))
        .toArrow()
    )
    if tree_sample_size and is_tree_suitable(vectors := to_matrix(sample["vector"])):
        return TreePartitioner.fit(vectors, num_rows, shard_rows)
    return CellPartitioner.fit(
        to_matrix(sample[:cell_sample_size].sort_by("id")["vector"]),
        num_rows,
        shard_rows,
    )


def _calibrate_probe_count(
    search: Callable[..., DataFrame],
    query_df: DataFrame,
    num_cells: int,
    recall: float,
    count: int,
) -> int:
    """Return the smallest probe count that reaches ``recall`` for every metric on a sample of ``count`` queries."""
    probe_counts = sorted(
        {
            math.ceil(num_cells / 1.5**step)
            for step in range(math.ceil(math.log(num_cells, 1.5)) + 1)
        }
    )
    sample_df = query_df.orderBy(xxhash64(*query_df.columns)).limit(count)
    trials_df = sample_df.selectExpr(
        "vector",
        "needs",
        "xxhash64(vector) AS query",
        f"explode({literal(probe_counts)}) AS tried",
    )
    results_df = search(
        trials_df.withColumn("probes", col("tried")), count * len(probe_counts)
    )
    results_df = results_df.selectExpr(
        "query", "tried", "posexplode(found) AS (metric, neighbours)"
    )
    true_radius = F.min(array_max("neighbours.distance")).over(
        Window.partitionBy("query", "metric")
    )
    recall_expr = "try_divide(sum(size(filter(neighbours, one -> one.distance <= true_radius))), sum(size(neighbours)))"
    recall_df = (
        results_df.withColumn("true_radius", true_radius)
        .groupBy("metric", "tried")
        .agg(expr(recall_expr).alias("recall"))
    )
    max_insufficient_probes = (
        recall_df.where(col("recall") < recall).agg(F.max("tried")).first()[0] or 0
    )
    return min(
        (
            num_probes
            for num_probes in probe_counts
            if num_probes > max_insufficient_probes
        ),
        default=num_cells,
    )


class _BroadcastSearch:
    """Broadcasts a small pool and searches all of it, or only each query's probed cells if ``cells`` is given."""

    def __init__(
        self,
        pool: DataFrame,
        k: int,
        metrics: Sequence[str],
        cells: VoronoiCells | None,
    ):
        self.k = k
        self.metrics = metrics
        self.cells = cells
        self.pool = pool.sparkSession.sparkContext.broadcast(
            _compact_pool(pool.toArrow())
        )

    def __call__(self, query_df: DataFrame, num_rows: int) -> DataFrame:
        broadcast_pool = self.pool
        settings = (self.k, self.metrics, self.cells)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searcher = _ArrowSearcher(broadcast_pool.value, *settings)
            for batch in batches:
                yield from searcher.answers(batch)
            del searcher
            release_memory()

        partitioned_df = query_df.repartition(
            compute_partition_count(
                query_df.sparkSession, num_rows * len(self.metrics), QUERIES_PER_TASK
            )
        )
        return partitioned_df.withColumn(
            "radii", _make_unbounded_radii(self.metrics)
        ).mapInArrow(search_partition, _build_result_schema(query_df))


class _ShardedSearch:
    """Base class for searches that split the pool into shards and shuffle queries to those shards."""

    def __init__(
        self,
        pool: DataFrame,
        k: int,
        metrics: Sequence[str],
        cells: VoronoiCells | None,
        shard_rows: int,
        num_shards: int,
    ):
        self.spark = pool.sparkSession
        self.pool = pool
        self.k = k
        self.metrics = metrics
        self.cells = cells
        self.shard_rows = shard_rows
        self.shards = num_shards

    def _meet(self, query_df: DataFrame, num_rows: int) -> DataFrame:
        """Search each shard for the queries routed to it. ``num_rows`` is the total row count of ``query_df``.

        A hot shard is replicated and re-indexed only once per ``shard_rows`` queries, or to keep all cores busy.
        Its points sort before its queries, so a task holds one shard in memory and processes one batch at a time.
        """
        settings = self.k, self.metrics, self.cells
        rows_per_core = num_rows // self.spark.sparkContext.defaultParallelism
        block_rows = min(
            self.shard_rows, max(rows_per_core, get_group_split_threshold(self.spark))
        )
        salted_query_df, salted_pool_df = salt_hot_keys(
            query_df, self.pool, "shard", block_rows
        )
        combined_df = _padded(salted_query_df, salted_pool_df, True).unionByName(
            _padded(salted_pool_df, salted_query_df, False)
        )
        columns = query_df.columns, self.pool.drop("shard").columns
        # Give each (shard, salt) block its own partition; hash partitioning would give some tasks several and others none.
        num_partitions = self.shards + num_rows // block_rows
        partitioned_df = combined_df.repartitionById(
            num_partitions,
            expr(
                f"int(IF({SALT_COLUMN} = 0, shard, {self.shards - 1} + {SALT_COLUMN}) % {num_partitions})"
            ),
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "shard", SALT_COLUMN, "is_question"
        )
        return sorted_df.mapInArrow(
            lambda batches: _answers(batches, *columns, settings),
            _build_result_schema(query_df),
        )

    def _merged(self, shard_results: Column) -> Column:
        """Merge a query's array of per-shard results into a single top-k result."""
        k = self.k

        def merge(results: pa.Array) -> pa.Array:
            return merge_neighbour_results(results, k)

        return arrow_udf(merge, f"array<{_NEIGHBOURS_TYPE}>")(shard_results)


class _CellSearch(_ShardedSearch):
    """Exact search over a pool of any size. Only the partition index, which is bounded in size, is collected."""

    def __init__(
        self,
        pool: DataFrame,
        k: int,
        metrics: Sequence[str],
        partitioner: CellPartitioner,
        shard_rows: int,
    ):
        part_id = apply_model(pool.sparkSession, partitioner.parts, "vector", "bigint")
        assigned_df = materialize(pool.withColumn("part", part_id))
        self.atlas = _build_partition_index(assigned_df, partitioner, shard_rows)
        super().__init__(
            assigned_df, k, metrics, None, shard_rows, int(self.atlas.first_shards[-1])
        )
        self.pool = self._with_shard(assigned_df, "id")

    def __call__(self, query_df: DataFrame, num_rows: int) -> DataFrame:
        distinct_df = query_df.select(*_QUERY_COLUMNS).distinct()
        numbered_df = distinct_df.withColumns(
            {"query_no": monotonically_increasing_id(), "part": self._home_part()}
        )
        assigned_df = materialize(self._with_shard(numbered_df, "query_no"))
        requests_df = assigned_df.withColumns(
            {
                "question": struct(*_QUERY_COLUMNS),
                "radii": _make_unbounded_radii(self.metrics),
            }
        )
        initial_df = self._meet(requests_df, num_rows).selectExpr(
            "query_no", "question", "found", "array(shard) AS visited"
        )
        completed_dfs = (
            df.select(_digest(), col("question").alias("_answered"), "found")
            for df in self._rounds(initial_df)
        )
        results_df = materialize(union_by_name(completed_dfs))
        row_bytes_expr = f"8 * size(_answered.vector) + {40 * self.k} * size(found)"
        result_stats = results_df.selectExpr(
            "count(*)", f"coalesce(sum({row_bytes_expr}), 0)"
        ).first()
        keyed_df = (
            query_df.withColumn("question", struct(*_QUERY_COLUMNS))
            .drop(*_QUERY_COLUMNS)
            .select("*", _digest())
        )
        # Filter out hash collisions. Spark would make a plain equality the leading join key and sort by vectors.
        matched_df = (
            LookupTable(results_df, *result_stats)
            .join(keyed_df, "_digest")
            .where("array_contains(array(_answered), question)")
        )
        return matched_df.drop("question", "_answered", "_digest")

    def _rounds(self, pending_df: DataFrame) -> Iterator[DataFrame]:
        """Route queries to unvisited shards in rounds, yielding the queries that have no shards left to search."""
        radii = expr(
            f"transform(found, list -> coalesce(get(list, {self.k - 1}).distance, double('inf')))"
        )
        visit_count = size("next")
        for visit_limit in chain(VISITS_PER_ROUND, repeat(VISITS_PER_ROUND[-1])):
            routed_df = materialize(
                pending_df.withColumn("radii", radii).withColumn(
                    "next", self._next_shards(visit_limit)
                )
            )
            num_queries, num_visits, max_visits = routed_df.agg(
                count_if(visit_count > 0), F.sum(visit_count), F.max(visit_count)
            ).first()
            yield routed_df.where("size(next) = 0")
            if not num_visits:
                return
            pending_df = self._after_visits(
                routed_df.where("size(next) > 0"), num_queries, num_visits
            )
            if max_visits < visit_limit:
                yield pending_df
                return

    def _after_visits(
        self, routed_df: DataFrame, queries: int, num_visits: int
    ) -> DataFrame:
        """Search each query's ``next`` shards and merge the new neighbours into ``found``."""
        requests_df = routed_df.selectExpr(
            "query_no", "question.*", "radii", "explode(next) AS shard"
        )
        non_empty_df = self._meet(requests_df, num_visits).where(
            "size(flatten(found)) > 0"
        )
        # Neighbour lists compress well in a shuffle, so partitions that Spark sized by shuffle bytes would be too large.
        num_partitions = compute_partition_count(self.spark, queries, QUERIES_PER_TASK)
        new_results_df = (
            non_empty_df.repartition(num_partitions, "query_no")
            .groupBy("query_no")
            .agg(collect_list("found").alias("more"))
        )
        joined_df = routed_df.repartition(num_partitions, "query_no").join(
            new_results_df.hint("merge"), "query_no", "left"
        )
        merged_results = self._merged(expr("array(found) || coalesce(more, array())"))
        return joined_df.select(
            "query_no",
            "question",
            merged_results.alias("found"),
            concat("visited", "next").alias("visited"),
        )

    def _with_shard(self, frame: DataFrame, key: str) -> DataFrame:
        """Replace each row's ``part`` with one of that part's shards, chosen by hashing ``key``."""

        def assign_shards(
            index: PartitionIndex, part_ids: pa.Array, hashes: pa.Array
        ) -> pa.Array:
            return pa.array(index.shard_of(part_ids.to_numpy(), hashes.to_numpy()))

        return frame.withColumn(
            "shard", self._look_up(assign_shards, "bigint", "part", xxhash64(key))
        ).drop("part")

    def _home_part(self) -> Column:
        k = self.k

        def find_initial_parts(index: PartitionIndex, vectors: pa.Array) -> pa.Array:
            batches = np.array_split(
                to_matrix(vectors), math.ceil(len(vectors) / _ROUTING_BATCH_SIZE)
            )
            return pa.array(
                np.concatenate([index.home_parts(queries, k) for queries in batches])
            )

        return self._look_up(find_initial_parts, "bigint", "vector")

    def _next_shards(self, max_shards: int) -> Column:
        """Return up to ``max_shards`` of each query's nearest unvisited shards that lie within any of its radii."""
        metrics = self.metrics

        def route_queries(
            index: PartitionIndex, vectors: pa.Array, radii: pa.Array, visited: pa.Array
        ) -> pa.Array:
            num_shards, routes = index.first_shards[-1], []
            max_radii = np.zeros((len(vectors), len(metrics)))
            radii_per_need = (
                radii.flatten().to_numpy().reshape(-1, len(metrics)) + TIE_TOLERANCE
            )
            np.maximum.at(
                max_radii, _get_parent_indices(radii)[:: len(metrics)], radii_per_need
            )
            # A query may be within range of every part, so use smaller batches for a large partition index.
            batch_size = min(
                _ROUTING_BATCH_SIZE, _PART_VISITS_PER_BATCH // index.sizes.size + 1
            )
            for start in range(0, len(vectors), batch_size):
                rows = slice(start, start + batch_size)
                queries, batch_visited = to_matrix(vectors[rows]), visited[rows]
                metric_radii = zip(metrics, max_radii[rows].T)
                in_range = (
                    index.shards_within(metric, queries, radius)
                    for metric, radius in metric_radii
                )
                pair_keys = np.concatenate(
                    [
                        query_idx * num_shards + shard_ids
                        for query_idx, shard_ids in in_range
                    ]
                )
                unvisited = np.setdiff1d(
                    pair_keys,
                    _get_parent_indices(batch_visited) * num_shards
                    + batch_visited.flatten().to_numpy(),
                )
                query_idx, shard_ids = np.divmod(unvisited, num_shards)
                within_limit = (
                    np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                    < max_shards
                )
                nearest_shards = shard_ids[
                    index.nearest_first(queries, query_idx, shard_ids)
                ][within_limit]
                routes.append(
                    to_lists(
                        nearest_shards,
                        np.bincount(query_idx[within_limit], minlength=len(queries)),
                    )
                )
            return pa.concat_arrays(routes)

        return self._look_up(
            route_queries, "array<bigint>", "question.vector", "radii", "visited"
        )

    def _look_up(
        self,
        question: Callable[..., pa.Array],
        return_type: str,
        *columns: Column | str,
    ) -> Column:
        return make_broadcast_udf(self.spark, self.atlas, question, return_type)(
            *columns
        )


class _ProbeSearch(_ShardedSearch):
    """Searches each query's probed cells in a pool of any size. Nearby cells share a shard to limit query fan-out."""

    def __init__(
        self,
        pool: DataFrame,
        k: int,
        metrics: Sequence[str],
        cells: VoronoiCells,
        shard_rows: int,
    ):
        assigned_df = materialize(
            pool.withColumn(
                "cell", apply_model(pool.sparkSession, cells.assign, "vector", "bigint")
            )
        )
        counts = assigned_df.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(len(cells.centres), int)
        cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        self.strip = ShardLayout.of(cells, cell_sizes, shard_rows)

        def assign_shards(
            layout: ShardLayout, cell_ids: pa.Array, hashes: pa.Array
        ) -> pa.Array:
            return pa.array(layout.shard_of(cell_ids.to_numpy(), hashes.to_numpy()))

        shard_id = make_broadcast_udf(
            pool.sparkSession, self.strip, assign_shards, "bigint"
        )("cell", xxhash64("id"))
        super().__init__(
            assigned_df.withColumn("shard", shard_id),
            k,
            metrics,
            cells,
            shard_rows,
            self.strip.shards,
        )

    def __call__(self, query_df: DataFrame, num_rows: int) -> DataFrame:
        num_partitions = compute_partition_count(self.spark, num_rows, QUERIES_PER_TASK)
        numbered_df = query_df.repartition(num_partitions).withColumn(
            "query_no", monotonically_increasing_id()
        )
        routed_df = materialize(numbered_df.withColumn("probes", self._visits()))
        radii = _make_unbounded_radii(self.metrics).alias("radii")
        requests_df = routed_df.select(
            "query_no", "vector", "needs", radii, inline("probes")
        )
        shard_results_df = self._meet(
            requests_df, routed_df.agg(F.sum(size("probes"))).first()[0] or 0
        )
        grouped_by_query = shard_results_df.repartition(
            num_partitions, "query_no"
        ).groupBy("query_no")
        results_df = grouped_by_query.agg(collect_list("found").alias("found"))
        joined_df = (
            routed_df.drop(*_QUERY_COLUMNS)
            .repartition(num_partitions, "query_no")
            .join(results_df.hint("merge"), "query_no")
        )
        return joined_df.withColumn("found", self._merged(col("found"))).drop(
            "query_no"
        )

    def _visits(self) -> Column:
        """Return each ``shard`` a query must visit, with the cells to search there as ``probes``."""
        k = self.k

        def route_queries(
            layout: ShardLayout, vectors: pa.Array, probes: pa.Array
        ) -> pa.Array:
            batch_slices = (
                slice(start, start + _ROUTING_BATCH_SIZE)
                for start in range(0, len(vectors), _ROUTING_BATCH_SIZE)
            )
            return pa.concat_arrays(
                [
                    layout.visits(to_matrix(vectors[rows]), probes[rows].to_numpy(), k)
                    for rows in batch_slices
                ]
            )

        return_type = "array<struct<shard: bigint, probes: array<int>>>"
        return make_broadcast_udf(self.spark, self.strip, route_queries, return_type)(
            "vector", "probes"
        )


def _digest() -> Column:
    """Hash ``question`` into a join key that sorts much faster than vectors.

    The null positions are hashed too, because ``xxhash64`` skips null elements.
    """
    return expr(
        "xxhash64(question, transform(question.vector, part -> part IS NULL)) AS _digest"
    )


def _padded(df: DataFrame, other_df: DataFrame, is_question: bool) -> DataFrame:
    """Prepare ``df`` for a union by adding ``is_question`` and placeholders for the columns only ``other_df`` has."""
    placeholders = {
        field.name: _make_placeholder_column(field.dataType)
        for field in other_df.schema
        if field.name not in df.columns
    }
    return df.withColumns(placeholders | {"is_question": lit(is_question)})


def _make_placeholder_column(kind: DataType) -> Column:
    """Return a non-null placeholder, since Spark takes quadratic time to write consecutive null arrays to Arrow."""
    if isinstance(kind, StructType):
        return struct(
            *(
                _make_placeholder_column(field.dataType).alias(field.name)
                for field in kind
            )
        )
    return (
        array().cast(kind.simpleString())
        if isinstance(kind, ArrayType)
        else lit(0).cast(kind)
    )


def _answers(
    batches: Iterator[pa.RecordBatch],
    asking: list[str],
    offering: list[str],
    settings: tuple,
) -> Iterator[pa.RecordBatch]:
    """Search a partition sorted by shard and salt. ``asking`` lists the query columns and ``offering`` the pool columns."""
    for _, runs in groupby(_runs(batches), itemgetter(0)):
        pool_batches, searcher = [], None
        for _, is_query, batch in runs:
            if not is_query:
                pool_batches.append(batch.select(offering))
                continue
            searcher = searcher or _ArrowSearcher(
                pa.Table.from_batches(pool_batches, batch.select(offering).schema),
                *settings,
            )
            pool_batches.clear()
            yield from searcher.answers(batch.select(asking))
            # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
            pa.default_memory_pool().release_unused()
        del pool_batches, searcher
        release_memory()


def _runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], int, pa.RecordBatch]]:
    """Split batches into runs of equal keys, yielding ``([shard, salt], is_query, rows)`` for each run."""
    for batch in filter(len, batches):
        keys = np.column_stack(
            [batch["shard"], batch[SALT_COLUMN], batch["is_question"]]
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1, len(batch)]
        ):
            *block_key, is_query = keys[start].tolist()
            yield block_key, is_query, batch[start:stop]


def _build_partition_index(
    assigned_df: DataFrame, partitioner: CellPartitioner, shard_rows: int
) -> PartitionIndex:
    """Build the partition index from each cell's bounding box and each part's row count."""
    components_df = assigned_df.selectExpr(
        f"part div {partitioner.parts_per_cell} AS cell",
        "posexplode(vector) AS (axis, value)",
    )
    bound_exprs = (
        expr(f"IF(count(value) = count(*), {agg_name}(value), NULL)")
        for agg_name in ("min", "max")
    )
    bounding_boxes, counts = run_concurrently(
        assigned_df.sparkSession,
        components_df.groupBy("cell", "axis").agg(*bound_exprs).toArrow,
        assigned_df.groupBy("part").count().toArrow,
    )
    cell_ids, axes, min_values, max_values = (
        column.to_numpy() for column in bounding_boxes.columns
    )
    low, high = np.zeros((2, *partitioner.cells.centres.shape))
    low[cell_ids, axes], high[cell_ids, axes] = min_values, max_values
    part_sizes = np.zeros((len(low), partitioner.parts_per_cell), int)
    part_sizes.flat[counts["part"].to_numpy()] = counts["count"].to_numpy()
    return (
        TreePartitionIndex
        if isinstance(partitioner, TreePartitioner)
        else PartitionIndex
    )(partitioner, low, high, part_sizes, shard_rows)


class _ArrowSearcher:
    """Searches an Arrow table of pool rows, returning one neighbour list per query, ``need`` and metric."""

    def __init__(
        self,
        pool: pa.Table,
        k: int,
        metrics: Sequence[str],
        cells: VoronoiCells | None = None,
    ):
        order = pc.sort_indices(pool["id"]).to_numpy()
        self.pool = pool.drop_columns("vector").take(order)
        self.k = k
        self.metrics = metrics
        self.cells = cells
        self.vectors = _to_ordered_matrix(pool["vector"], order)
        self.offers = (
            to_matrix(self.pool["offers"]).T if "offers" in pool.column_names else None
        )
        self.numbers = (
            self.pool["cell"].to_numpy() if "cell" in pool.column_names else None
        )
        self._shard: CellShard | TreeShard | None = None

    def answers(self, query_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the queries with their neighbours in ``found``, in bounded chunks regardless of the input batch size."""
        for start in range(0, len(query_batch), _QUERIES_PER_BATCH):
            yield from self._answer(
                pa.Table.from_batches([query_batch.slice(start, _QUERIES_PER_BATCH)])
            ).to_batches()

    def _answer(self, query_table: pa.Table) -> pa.Table:
        needs = query_table["needs"].combine_chunks()
        empty_result = np.empty(0, int), np.empty(0, int), np.empty(0)
        list_idx, point_idx, distances = map(
            np.concatenate, zip(empty_result, *self._search(query_table, needs))
        )
        order = np.argsort(list_idx, kind="stable")
        neighbour_rows = self.pool.select(["id", "label"]).take(point_idx[order])
        fields = [
            distances[order],
            neighbour_rows["id"].combine_chunks(),
            neighbour_rows["label"].combine_chunks(),
        ]
        entries = pa.StructArray.from_arrays(fields, ["distance", "id", "label"])
        lists_per_query = needs.value_lengths().to_numpy() * len(self.metrics)
        neighbour_lists = to_lists(
            to_lists(entries, np.bincount(list_idx, minlength=lists_per_query.sum())),
            lists_per_query,
        )
        return query_table.drop_columns(_SEARCH_INPUTS).append_column(
            "found", neighbour_lists
        )

    def _search(
        self, query_table: pa.Table, needs: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the neighbours' list indices, pool row indices and distances, for one batch and metric at a time."""
        if not len(self.vectors):
            return
        queries = to_matrix(query_table["vector"])
        probes = query_table["probes"].combine_chunks()
        parent_indices = _get_parent_indices(needs)
        radii = (
            pc.list_flatten(query_table["radii"])
            .to_numpy()
            .reshape(-1, len(self.metrics))
        )
        for start in range(0, len(parent_indices), _LISTS_PER_BATCH):
            self._shard = self._shard or self._indexed()
            batch_slice = slice(start, start + _LISTS_PER_BATCH)
            rows, query_idx = np.unique(
                parent_indices[batch_slice], return_inverse=True
            )
            requests = (
                None
                if self.offers is None
                else NeighbourRequests(
                    query_idx, needs.flatten().to_numpy()[batch_slice], self.offers
                )
            )
            probe_args = (
                []
                if self.cells is None
                else [self._probed(queries[rows], probes.take(rows))]
            )
            for metric_idx, metric in enumerate(self.metrics):
                if metric != PARTIAL_EUCLIDEAN and (
                    np.isnan(queries[rows]).any() or np.isnan(self.vectors).any()
                ):
                    raise ValueError(
                        f"The {metric} distance needs complete vectors: fill or drop missing values first"
                    )
                with np.errstate(all="ignore"):
                    radius = radii[batch_slice, metric_idx]
                    neighbours = self._shard.nearest(
                        metric,
                        queries[rows],
                        self.k,
                        radius,
                        *probe_args,
                        wishes=requests,
                    )
                yield (start + neighbours.query) * len(
                    self.metrics
                ) + metric_idx, neighbours.point, neighbours.distance

    def _indexed(self) -> CellShard | TreeShard:
        if self.cells is None and is_tree_suitable(self.vectors):
            return TreeShard(self.vectors)
        return CellShard(self.vectors, self.cells, self.numbers)

    def _probed(self, queries: np.ndarray, probes: pa.Array) -> np.ndarray:
        """Return a mask of the non-empty cells each query probes. ``probes`` holds either cell id lists or probe counts."""
        shard = self._shard
        if pa.types.is_list(probes.type):
            mask = np.zeros((len(queries), len(shard.occupied)), bool)
            cell_ids = probes.flatten().to_numpy()
            in_shard = np.isin(cell_ids, shard.occupied)
            mask[
                _get_parent_indices(probes)[in_shard],
                np.searchsorted(shard.occupied, cell_ids[in_shard]),
            ] = True
            return mask
        batch_slices = (
            slice(start, start + _ROUTING_BATCH_SIZE)
            for start in range(0, len(queries), _ROUTING_BATCH_SIZE)
        )
        return np.vstack(
            [
                shard.cells.probed(
                    queries[rows], probes[rows].to_numpy(), shard.sizes, self.k
                )
                for rows in batch_slices
            ]
        )


def _compact_pool(pool: pa.Table) -> pa.Table:
    """Sort the pool by id and store its vectors contiguously, so that tasks can search them without copying."""
    order = pc.sort_indices(pool["id"]).to_numpy()
    vectors = from_matrix(_to_ordered_matrix(pool["vector"], order))
    return pool.drop_columns("vector").take(order).append_column("vector", vectors)


def _to_ordered_matrix(vectors: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Convert the vectors to a matrix in the given order, chunk by chunk so that they are copied at most once."""
    if vectors.num_chunks == 1 and np.all(order[1:] > order[:-1]):
        return to_matrix(vectors.chunk(0))
    target_rows = np.argsort(order)
    matrix = np.empty((len(order), len(vectors[0]) if len(order) else 0))
    for chunk in filter(len, vectors.chunks):
        matrix[target_rows[: len(chunk)]], target_rows = (
            to_matrix(chunk),
            target_rows[len(chunk) :],
        )
    return matrix


def _get_parent_indices(list_array: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened list array."""
    return np.repeat(np.arange(len(list_array)), list_array.value_lengths().to_numpy())


def _make_unbounded_radii(metrics: Sequence[str]) -> Column:
    """Return the initial search radii for a query: infinity for each ``need`` and metric."""
    return array_repeat(lit(math.inf), size("needs") * len(metrics))


def _build_result_schema(query_df: DataFrame) -> StructType:
    return (
        query_df.drop(*_SEARCH_INPUTS)
        .withColumn("found", lit(None).cast(f"array<{_NEIGHBOURS_TYPE}>"))
        .schema
    )
