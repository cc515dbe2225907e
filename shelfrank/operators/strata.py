"""2D partitioning of ratings into strata: a grid of user blocks by product stripes.

An embedding is replicated to every stratum that references it. Partitioning by user alone would send a product to
nearly as many tasks as it has raters. A grid limits each user to one stratum per stripe and each product to one per
block, regardless of rating count. Strata are grouped into bands, each run by one task with one copy of each embedding.
"""

from __future__ import annotations

from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, when, xxhash64

from shelfrank.functions.hashing import hash_bucket
from shelfrank.operators.bands import Bands
from shelfrank.operators.ratings import PAIR_KEYS, Ratings
from shelfrank.operators.relational import flag_matches, number_duplicates, union_tables
from shelfrank.operators.shards import ShardedRatings
from shelfrank.operators.tiles import Grid, count_chunks

# Strata only grow to full size once there are this many, so that small datasets also train in parallel.
_STRATA_BEFORE_GROWTH = 8

# A user or product is salted across all blocks or stripes if this many ids of its size would fill a stratum.
_HEAVY_IDS_PER_STRATUM = 16

# Per-band limits: the number of strata, and the expected number of embeddings per row of one full stratum.
_MOST_STRATA_PER_BAND = 16
_EMBEDDINGS_PER_ROW = 3


def _expected_partition_count(n_cells: str, n_partitions: int) -> Column:
    """Return the expected number of partitions an id's cells span, in integer thousandths for deterministic sums."""
    return F.round(
        1_000 * n_partitions * (1 - F.pow(lit(1 - 1 / n_partitions), n_cells))
    ).cast("long")


def _estimate_shuffled_embeddings(
    ratings: Ratings, grids: list[Grid]
) -> dict[Grid, float]:
    """Estimate, for each grid, the total number of embeddings shuffled to its tiles."""
    rating_counts = union_tables(
        [ratings.users.select("n_rated"), ratings.products.select("n_raters")]
    )
    replica_counts = (
        coalesce(
            _expected_partition_count("n_rated", grid.n_stripes),
            _expected_partition_count("n_raters", grid.n_blocks),
        )
        for grid in grids
    )
    return {
        grid: total / 1_000
        for grid, total in zip(
            grids, rating_counts.agg(*map(F.sum, replica_counts)).first()
        )
    }


def cheapest_grid(ratings: Ratings, most_rows: int) -> Grid:
    """Return the grid that shuffles the fewest embeddings, with at most about ``most_rows`` rows per stratum."""
    n_rows = ratings.shape.n_rows
    min_strata = min(
        count_chunks(n_rows * _STRATA_BEFORE_GROWTH, most_rows), _STRATA_BEFORE_GROWTH
    )
    n_bits = (max(2, min_strata, count_chunks(n_rows, most_rows)) - 1).bit_length()
    shuffle_costs = _estimate_shuffled_embeddings(
        ratings, [Grid(2 ** (n_bits - bits), 2**bits) for bits in range(n_bits + 1)]
    )
    return min(shuffle_costs, key=shuffle_costs.get)


def cheapest_bands(ratings: Ratings, strata: Grid, most_rows: int) -> Grid:
    """Return the coarser grid that shuffles the fewest embeddings, subject to task size and minimum parallelism."""
    min_bands = max(_STRATA_BEFORE_GROWTH, strata.n_tiles // _MOST_STRATA_PER_BAND)
    if strata.n_tiles <= min_bands:
        return strata
    axis_sizes = (
        [2**bits for bits in range(n.bit_length())]
        for n in (strata.n_blocks, strata.n_stripes)
    )
    shuffle_costs = _estimate_shuffled_embeddings(
        ratings,
        [
            grid
            for grid in starmap(Grid, product(*axis_sizes))
            if grid.n_tiles >= min_bands
        ],
    )
    feasible_grids = (
        grid
        for grid, n_embeddings in shuffle_costs.items()
        if n_embeddings <= grid.n_tiles * _EMBEDDINGS_PER_ROW * most_rows
    )
    return min(feasible_grids, key=shuffle_costs.get, default=strata)


def with_strata(ratings: Ratings, grid: Grid, most_rows: int) -> DataFrame:
    """Add each rating row's stratum as ``tile``, derived deterministically from the row's values.

    A hot user or product would skew its block or stripe, so its rows are hashed individually.
    """
    shape = ratings.shape
    rows = ratings.rows
    hot_key_threshold = count_chunks(most_rows, _HEAVY_IDS_PER_STRATUM)
    partition_hashes = {key: xxhash64(key) for key in PAIR_KEYS}
    if (
        max(shape.most_ratings, shape.most_raters + shape.n_rows - shape.n_cells)
        > hot_key_threshold
    ):
        rows = number_duplicates(rows)
        row_hash = xxhash64(*PAIR_KEYS, F.round("rating", 6), "copy_no")
        for key in PAIR_KEYS:
            hot_keys = (
                ratings.cells.groupBy(key)
                .agg((F.sum("n_rows") > hot_key_threshold).alias("heavy"))
                .filter("heavy")
            )
            rows = flag_matches(rows, hot_keys, key, f"heavy_{key}")
            partition_hashes[key] = when(col(f"heavy_{key}"), row_hash).otherwise(
                partition_hashes[key]
            )
    block, stripe = (
        hash_bucket(n, lit(key), partition_hashes[key])
        for n, key in zip((grid.n_blocks, grid.n_stripes), PAIR_KEYS)
    )
    return rows.select(
        *PAIR_KEYS, "rating", (block * grid.n_stripes + stripe).alias("tile")
    )


def in_strata(
    ratings: Ratings, most_rows: int, grid: Grid | None = None
) -> ShardedRatings:
    """Partition all rating rows, including duplicates, into one shard per stratum. Defaults to ``cheapest_grid``."""
    grid = grid or cheapest_grid(ratings, most_rows)
    return ShardedRatings(
        ratings.shape, with_strata(ratings, grid, most_rows), grid.n_tiles
    )


def group_into_bands(ratings: Ratings, most_rows: int) -> Bands:
    """Partition the ratings into strata and group them into the bands chosen by ``cheapest_bands``."""
    strata = cheapest_grid(ratings, most_rows)
    bands = cheapest_bands(ratings, strata, most_rows)
    stratum_id = col("number")
    block = floor(stratum_id / strata.n_stripes) % bands.n_blocks
    stripe = stratum_id % bands.n_stripes
    return Bands(
        in_strata(ratings, most_rows, strata), bands, block * bands.n_stripes + stripe
    )
