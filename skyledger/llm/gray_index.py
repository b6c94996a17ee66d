"""Hamming-distance similarity search over 64-bit codes using a hierarchical Gray-order index.

The index follows Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search
Queries Over MapReduce" (2015). Codes are sorted by Gray rank, so neighbours share their leading
bits. Each node covers a contiguous range of codes and stores two bitmasks: `ones` for the bits set
in every code, and `zeros` for the bits unset in every code. Where two nodes' masks conflict, every
pair of their descendant codes differs. Conflicts can only increase with depth, so a node pair with
too many is pruned along with its subtrees.

Spark joins traverse the tree from the root to fixed-size pages, and each task continues from there
to individual codes. A dense cluster of similar codes therefore only adds pages.

To prune early, the codes are indexed in radius + 1 rotations. By the cycle lemma, two codes
within the radius have a rotation in which their first j of radius + 1 blocks contain fewer than j
differences, for every j. These tighter prefix limits therefore cause no false negatives.
"""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.logic import all_of
from skyledger.functions.numbers import quotient
from skyledger.llm.batches import Rows, map_rows
from skyledger.operators.keys import assign_ordered_ids
from skyledger.scratch import materialize

CODE_BITS = 64
CODES_PER_PAGE = 1024
# Number of children per node above the page level and within a page, respectively.
UPPER_FANOUT = 32
LOWER_FANOUT = 4


def find_hamming_edges(
    codes: DataFrame, radius: int, page_size: int = CODES_PER_PAGE
) -> DataFrame:
    """Return edges (`code`, `other`) with the same connectivity as all pairs within `radius`.

    `codes` must be a materialized table of distinct `code` values. Each page pair emits a spanning
    forest of its matches, which avoids emitting every pair in a dense cluster.
    """
    if not 0 <= radius < CODE_BITS:
        raise ValueError(f"the radius must be from 0 to {CODE_BITS - 1}, not {radius}")
    num_codes = codes.count()
    pages = materialize(_build_pages(codes, num_codes, radius, page_size))
    pairs = _find_candidate_page_pairs(
        pages, _tree_height(-(-num_codes // page_size), UPPER_FANOUT), radius
    )
    for side in ("left", "right"):
        page_codes = pages.select("rotation", F.col("page").alias(side), F.col("codes"))
        pairs = pairs.join(
            page_codes.withColumnRenamed("codes", f"{side}_codes"), ["rotation", side]
        )

    def find_edges(rows: Rows) -> Rows:
        for rotation, *page_pair in rows:
            left, right = (
                np.array(page, np.int64).view(np.uint64) for page in page_pair
            )
            forest = _spanning_forest(_find_close_pairs(left, right, radius))
            unrotated = (forest >> rotation) | (forest << (-rotation % CODE_BITS))
            yield from zip(*unrotated.view(np.int64).tolist())

    candidates = pairs.select("rotation", "left_codes", "right_codes")
    return map_rows(candidates, find_edges, "code long, other long")


def _build_pages(
    codes: DataFrame, num_codes: int, radius: int, page_size: int
) -> DataFrame:
    """Sort each rotation of the codes by Gray rank and split it into pages with their bitmasks."""
    rotations = [block * CODE_BITS // (radius + 1) for block in range(radius + 1)]
    rotated = F.expr(
        f"shiftleft(code, rotation) | shiftrightunsigned(code, {CODE_BITS} - rotation)"
    )
    entries = codes.withColumn("rotation", F.explode(F.lit(rotations)))
    entries = entries.select("rotation", rotated.alias("turned"), rotated.alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        entries = entries.withColumn("rank", prefix_xor)
    indexed = assign_ordered_ids(entries, ["rotation", "rank"], "position", start=0)
    page = quotient(F.col("position") % max(num_codes, 1), page_size)
    return indexed.groupBy("rotation", page.alias("page")).agg(
        F.bit_and("turned").alias("ones"),
        F.bit_and(F.bitwise_not("turned")).alias("zeros"),
        F.sort_array(F.collect_list(F.struct("position", "turned"))).turned.alias(
            "codes"
        ),
    )


def _find_candidate_page_pairs(pages: DataFrame, height: int, radius: int) -> DataFrame:
    """Traverse each rotation's tree to find page pairs that may contain codes within `radius`."""
    pairs = pages.select(
        "rotation", F.lit(0).alias("left"), F.lit(0).alias("right")
    ).distinct()
    conflicts = F.expr("left_ones & right_zeros | left_zeros & right_ones")
    within_limits = all_of(
        F.bit_count(F.shiftrightunsigned(conflicts, suffix_bits)) <= limit
        for limit, suffix_bits in _prefix_distance_limits(radius)
    )
    for level in reversed(range(height)):
        node = quotient(F.col("page"), UPPER_FANOUT**level).alias("node")
        nodes = pages.groupBy("rotation", node).agg(
            F.bit_and("ones"), F.bit_and("zeros")
        )
        nodes = nodes.withColumn("parent", quotient(F.col("node"), UPPER_FANOUT))
        for side in ("left", "right"):
            children = nodes.toDF(
                "rotation", side, f"{side}_ones", f"{side}_zeros", "parent"
            )
            parents = pairs.withColumnRenamed(side, "parent")
            pairs = parents.join(children, ["rotation", "parent"]).drop("parent")
        pairs = pairs.filter((F.col("left") <= F.col("right")) & within_limits)
        pairs = pairs.select("rotation", "left", "right")
    return pairs


def _find_close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Traverse two pages' trees together and return the matching code pairs as a (2, n) array."""
    height = max(1, _tree_height(max(len(left), len(right)), LOWER_FANOUT))
    child_offsets = np.indices((LOWER_FANOUT, LOWER_FANOUT), np.int32).reshape(2, 1, -1)
    nodes = np.zeros((2, 1), np.int32)
    for left_masks, right_masks in zip(
        _build_tree_levels(left, height), _build_tree_levels(right, height)
    ):
        nodes = (nodes[:, :, None] * LOWER_FANOUT + child_offsets).reshape(2, -1)
        nodes = nodes[
            :, (nodes[0] < left_masks.shape[1]) & (nodes[1] < right_masks.shape[1])
        ]
        conflicts = np.bitwise_or(
            *(left_masks[:, nodes[0]] & right_masks[::-1, nodes[1]])
        )
        within_limits = [
            np.bitwise_count(conflicts >> suffix_bits) <= limit
            for limit, suffix_bits in _prefix_distance_limits(radius)
        ]
        nodes = nodes[:, np.all(within_limits, axis=0)]
    return np.stack([left[nodes[0]], right[nodes[1]]])


def _build_tree_levels(codes: np.ndarray, height: int) -> list[np.ndarray]:
    """Return a page's ones and zeros masks per level, from the root's children to the leaves."""
    levels = [np.stack([codes, ~codes])]
    while len(levels) < height:
        group_starts = np.arange(0, levels[0].shape[1], LOWER_FANOUT)
        levels.insert(0, np.bitwise_and.reduceat(levels[0], group_starts, axis=1))
    return levels


def _spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Reduce pairs to one edge from each code to the smallest code in its connected component."""
    codes, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(pairs.shape)
    roots = np.arange(len(codes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.stack([codes, codes[roots]])[:, roots != np.arange(len(codes))]


def _prefix_distance_limits(radius: int) -> list[tuple[int, int]]:
    """Return the maximum Hamming distance and the number of suffix bits for each code prefix."""
    return [
        (limit, CODE_BITS - (limit + 1) * CODE_BITS // (radius + 1))
        for limit in range(radius + 1)
    ]


def _tree_height(num_leaves: int, fanout: int) -> int:
    return next(height for height in count() if fanout**height >= num_leaves)
