"""Group near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated first. The distinct vectors are added to the posting lists of a pivot-permutation
index, and the candidate pairs in each list are verified in double precision. Long lists are split into blocks, and each
pair of blocks is compared as one tile. Candidate pairs are never shuffled: a tile emits only each member's link count
and enough edges to preserve its connected components.

Members of a pivot's core are guaranteed to be linked, so they are counted instead of compared. The cost of a dense
cluster of near duplicates is therefore linear in its size rather than quadratic.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from airtrust.functions.expressions import alias_columns
from airtrust.llm.pivot_index import (
    NO_CORE,
    Pivots,
    PivotSettings,
    candidates,
    rescale_embeddings,
)
from airtrust.scale.arrays import union_labels, to_matrix
from airtrust.scale.components import connected_components
from airtrust.scale.parallel import run_concurrently, get_parallelism
from airtrust.scale.scratch import materialize, short_lived_shuffles
from airtrust.scale.skew import join_lookup, salted_join

MIN_COSINE = 0.9

_DIGEST = ["digest_high", "digest_low"]
_LIST = ["length", "pivot"]
_CORE = ["length", "core"]
_TILE = [*_LIST, "low_block", "high_block"]
_LINKS = "id bigint, links bigint, joined_to bigint"
# Up to this many elements, gathering the two vectors of each candidate pair is cheaper than multiplying whole blocks.
_MAX_FETCHED_NUMBERS = 2**20


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: PivotSettings = PivotSettings(),
    block_vectors: int = 1536,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` (true for a group's representative) for each row.

    Two rows are linked if the index retrieves the pair and their ``embedding`` values have a cosine similarity of at
    least ``min_cosine``. Pairs below the threshold are never linked. A group's ``component_id`` is its lowest id. Only
    the ``vec_id`` and ``embedding`` columns are read.

    A row has no links and is kept if its id is null, or if its vector is null, empty, all zeros, or contains a null or
    non-finite element. Vectors may have any dimension, but only those of the same dimension are linked. Every row
    counts as a separate vector, so duplicate rows link to each other and get the same result. Empty input gives an
    empty result. ``block_vectors`` bounds the memory per task and does not affect the result.
    """
    spark = embeddings.sparkSession
    input_df = embeddings.select(
        "vec_id", when(_is_valid_embedding(), col("embedding")).alias("embedding")
    )
    with short_lived_shuffles(spark):
        digests, vectors = run_concurrently(
            spark,
            lambda: materialize(input_df.select("vec_id", *_digest())),
            lambda: _deduplicate_vectors(input_df),
        )
        with_length = vectors.select(
            "id", "count", "embedding", size("embedding").alias("length")
        )
        pivots = Pivots.fit(vectors, min_cosine, settings)
        described = materialize(
            pivots.with_descriptions(
                with_length.repartition(get_parallelism(spark), "id")
            )
        )
        tile_links = _link_tiles_in_batches(
            _tiles(described, settings, block_vectors), min_cosine, settings
        )

    is_valid = col(_DIGEST[0]).isNotNull()
    components = _assign_components(
        vectors, tile_links.unionByName(_link_cores(described))
    )
    valid_df = salted_join(
        digests.filter(is_valid), components, _DIGEST, ["vec_id"], sizes=vectors
    )
    invalid_df = digests.filter(~is_valid).withColumns(
        {"n_links": lit(0), "component_id": col("vec_id")}
    )
    is_kept = col("vec_id").eqNullSafe(col("component_id")).alias("kept")
    return valid_df.unionByName(invalid_df).select(
        "vec_id", "n_links", "component_id", is_kept
    )


def _is_valid_embedding() -> Column:
    # Spark sorts NaN above infinity. array_contains returns null if it finds no match and the array has a null element.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    is_complete = ~array_contains("embedding", lit(float("nan")).cast("float"))
    return (
        col("vec_id").isNotNull()
        & is_complete
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def _digest() -> list[Column]:
    """Return a 128-bit hash of the vector, used as the join key back to the rows to avoid reshuffling the vectors."""
    has_embedding = col("embedding").isNotNull()
    return [
        when(has_embedding, xxhash64(lit(name), "embedding")).alias(name)
        for name in _DIGEST
    ]


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Materialize the distinct valid vectors, each with an ``id``, its row ``count`` and its ``lowest`` row id."""
    grouped = df.filter(col("embedding").isNotNull()).groupBy("embedding")
    grouped = grouped.agg(count("*").alias("count"), F.min("vec_id").alias("lowest"))
    return materialize(
        grouped.select("*", *_digest(), monotonically_increasing_id().alias("id"))
    )


def _split_oversized_lists(postings: DataFrame, block_vectors: int) -> DataFrame:
    """Return the posting lists that need multiple ``blocks``, with a block range per large core and one for the rest."""
    core_sizes = postings.groupBy(*_LIST, "core").count()
    part = (
        when(col("count") > block_vectors, col("core")).otherwise(NO_CORE).alias("part")
    )
    parts = core_sizes.groupBy(*_LIST, part).agg(
        ceil(F.sum("count") / block_vectors).alias("blocks")
    )
    cumulative_blocks = F.sum("blocks").over(Window.partitionBy(*_LIST).orderBy("part"))
    parts = parts.withColumn("first", cumulative_blocks - col("blocks"))
    ranges = map_from_entries(
        collect_list(struct("part", struct("first", "blocks")))
    ).alias("ranges")
    return (
        parts.groupBy(*_LIST)
        .agg(ranges, F.sum("blocks").alias("blocks"))
        .filter("blocks > 1")
    )


def _tiles(
    described: DataFrame, settings: PivotSettings, block_vectors: int
) -> DataFrame:
    """Add each vector to its nearest pivots' posting lists, with one row per block its ``block`` is compared with."""
    postings = described.withColumn(
        "pivot", explode(F.slice("pivots", 1, settings.posted))
    )
    with_ranges = join_lookup(
        postings,
        materialize(_split_oversized_lists(postings, block_vectors)),
        _LIST,
        ["id"],
        "left",
    )
    with_ranges = with_ranges.withColumn(
        "own", expr(f"coalesce(ranges[core], ranges[{NO_CORE}])")
    )
    block_cols = alias_columns(
        block="coalesce(own.first + pmod(xxhash64(id), own.blocks), 0)",
        spared=f"IF(core = {NO_CORE}, 0, coalesce(ranges[core].blocks, 0))",
        to_meet="coalesce(blocks, 1) - spared",
    )
    exploded = with_ranges.select("*", *block_cols).withColumn(
        "turn", expr("explode(sequence(0, to_meet - 1))")
    )
    other_block = "turn + IF(turn >= own.first, spared, 0)"
    tile_cols = alias_columns(
        low_block=f"least(block, {other_block})",
        high_block=f"greatest(block, {other_block})",
    )
    return exploded.filter("to_meet > 0").select(*postings.columns, "block", *tile_cols)


def _link_tiles_in_batches(
    tiles: DataFrame, min_cosine: float, settings: PivotSettings
) -> DataFrame:
    """Verify tiles in batches, so that each shuffle holds a vector about once rather than once per posting list."""
    batch_col = pmod(xxhash64(*_TILE), lit(settings.posted))
    n_partitions = get_parallelism(tiles.sparkSession)

    def link_batch(batch_id: int) -> DataFrame:
        grouped = (
            tiles.filter(batch_col == batch_id)
            .repartition(n_partitions, *_TILE)
            .groupBy(*_TILE)
        )
        return materialize(
            grouped.applyInArrow(
                lambda tile: _link_tile(tile, min_cosine, settings), _LINKS
            )
        )

    return reduce(DataFrame.union, map(link_batch, range(settings.posted)))


def _link_cores(described: DataFrame) -> DataFrame:
    """Return the links within each core, with the same schema as :func:`_link_tile`."""
    members = described.filter(col("core") != NO_CORE).select(*_CORE, "id", "count")
    cores = members.groupBy(*_CORE).agg(
        *alias_columns(everyone="sum(count)", joined_to="min(id)", count="count(*)")
    )
    cores = materialize(cores.filter("count > 1"))
    joined = salted_join(members, cores.drop("count"), _CORE, ["id"], sizes=cores)
    return joined.select("id", *alias_columns(links="everyone - count"), "joined_to")


def _link_tile(tile: pa.Table, min_cosine: float, settings: PivotSettings) -> pa.Table:
    """Verify a tile's candidate pairs and return the members that have at least one link.

    ``links`` is the link count, including duplicate rows. ``joined_to`` is the representative of the member's connected
    component within the tile.
    """
    pivot, low_block, high_block = (
        tile[name][0].as_py() for name in ("pivot", "low_block", "high_block")
    )
    ids, counts, blocks, cores = (
        tile[name].to_numpy() for name in ("id", "count", "block", "core")
    )
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    permutations = to_matrix(tile["pivots"])
    is_candidate = candidates(permutations[left], permutations[right], pivot, settings)
    is_candidate &= (cores[left, None] != cores[right]) | (cores[right] == NO_CORE)
    src, dst = np.nonzero(
        np.triu(is_candidate, 1) if low_block == high_block else is_candidate
    )

    vectors = rescale_embeddings(tile["embedding"])
    is_similar = (
        _cosine_similarities(vectors[left], vectors[right], src, dst) >= min_cosine
    )
    src = left[src[is_similar]]
    dst = right[dst[is_similar]]
    links = (
        np.bincount(src, counts[dst], len(ids))
        + np.bincount(dst, counts[src], len(ids))
    ).astype(np.int64)
    joined_to = ids[union_labels(np.arange(len(ids)), src, dst)]
    return pa.table({"id": ids, "links": links, "joined_to": joined_to}).filter(
        links > 0
    )


def _cosine_similarities(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    if len(left_idx) * left.shape[1] <= _MAX_FETCHED_NUMBERS:
        dots = np.einsum("ij,ij->i", left[left_idx], right[right_idx])
    else:
        dots = (left @ right.T)[left_idx, right_idx]
    return dots / np.sqrt(
        np.einsum("ij,ij->i", left, left)[left_idx]
        * np.einsum("ij,ij->i", right, right)[right_idx]
    )


def _assign_components(vectors: DataFrame, linked: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each distinct vector, keyed by its digest."""
    edge_cols = least("id", "joined_to").alias("src"), greatest(
        "id", "joined_to"
    ).alias("dst")
    components = connected_components(
        linked.filter("id <> joined_to").select(*edge_cols).distinct()
    )
    link_counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    labelled = materialize(
        vectors.join(link_counts, "id", "left")
        .join(components, "id", "left")
        .select(
            *_DIGEST,
            "lowest",
            expr("coalesce(links, 0) + count - 1").alias("n_links"),
            coalesce("component", "id").alias("component"),
        )
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("lowest").alias("component_id"), count("*").alias("count")
    )
    component_ids = materialize(component_ids.filter("count > 1"))
    joined = salted_join(
        labelled,
        component_ids.drop("count"),
        ["component"],
        _DIGEST,
        "left",
        sizes=component_ids,
    )
    return joined.select(
        *_DIGEST, "n_links", coalesce("component_id", "lowest").alias("component_id")
    )
