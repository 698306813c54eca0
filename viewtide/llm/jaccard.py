"""Exact Jaccard similarity self-join on word n-grams, using blocked sparse matrix multiplication.

The incidence matrix has one row per distinct text and one column per n-gram, so multiplying it by
its transpose gives all pairwise overlaps. Size-based bounds prune nearly all of that product
(Bayardo, Ma and Srikant, 2007). For a threshold t, a row with n entries:

* must share at least t*n of them, so it is pruned if fewer than that occur in other rows;
* must share one of its n - ceil(t*n) + 1 rarest entries, its *prefix*, with the prefix of any match;
* needs an overlap of 2*t*n / (1 + t) with a larger row, so a shorter prefix, its *head*, suffices;
* matches a row with m entries if and only if their overlap is at least t*(n + m) / (1 + t).

Only blocks of rows that share a prefix column are multiplied. Within a block, only the *active*
rows, which have that column in their head, are multiplied with the rest. Columns with the same
minimum row ID, their *leader*, form one block, so a group of near-duplicates lands in a few blocks
rather than one per n-gram. Boilerplate and template n-grams are in no head and form no blocks.
Large blocks are split into stripes of rows, and each pair of stripes is a tile handled by one task.

Most rows of a large block are merged into one component up front (marked *joined*), and only tiles
containing other rows are multiplied. When counting links (matching pairs), an overlap bound merges
rows that form a clique (see :mod:`viewtide.llm.cliques`). When only components are needed,
multiplying adjacent stripes is enough for this step.

N-grams are compared by 64-bit hash. Only a collision within a pair of texts can affect the result.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.llm.blocks import Block, BlockedCorpus
from viewtide.llm.cliques import find_cliques
from viewtide.llm.countmin import make_count_estimator, build_count_min_sketch
from viewtide.llm.frames import (
    TEXT_KEY_BYTES,
    Columns,
    arrow_schema,
    to_arrow_table,
    join_on_text_key,
    materialize_and_clean_up,
    settle,
    text_key,
    temp_column_name,
)
from viewtide.llm.incidence import Incidence, connected_components, count_overlaps
from viewtide.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from viewtide.llm.texts import Texts, mix64, rolling_hashes, slice_texts, to_utf8_bytes
from viewtide.operators.components import with_connected_components
from viewtide.operators.joins import skew_aware_join
from viewtide.operators.ordering import top_n_per_group

_MATRIX = """
    text_key binary, copies long, n_shingles long, grams array<long>, n_prefix int, n_head int
"""
_STRIPE = ("leader", "active", "class", "stripe", "first_partner", "last_partner")
_FOREST = "node long, root long, n_links long"
# Each row counts as at least this many entries when sizing stripes, bounding both rows and entries.
_ENTRIES_PER_ROW = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and partition sizes. The partition sizes never affect the result.

    Each text is represented by its set of distinct ``shingle_words``-word shingles, after ASCII
    lowercasing and splitting on ASCII whitespace. A shorter text yields a single shingle. A null
    text or one without words has an empty set and matches nothing, not even its exact duplicates.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    stripe_rows: int = 256
    block_bytes: int | None = None

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]."
            )

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as an integer ratio, so pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def with_similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and, optionally, ``n_links`` (other rows matched).

    ``component_id`` is the minimum non-null ``doc_id`` in the row's connected component, including
    the row itself. Every row is treated as a separate document, regardless of its ID.
    """
    defaults = {"n_shingles": F.lit(0), "component_id": F.col("doc_id")}
    if count_links:
        defaults["n_links"] = F.lit(0)
    components = materialize_and_clean_up(
        lambda: _find_components(docs, similarity, count_links)
    )
    joined = join_on_text_key(docs, components.select("text_key", *defaults))
    return joined.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per connected component: the one with the lowest ``doc_id``, nulls last.

    Rows without words belong to no component and are always kept.
    """
    components = materialize_and_clean_up(
        lambda: _find_components(docs, similarity, count_links=False)
    )
    key_col = temp_column_name()
    rank_col = temp_column_name()
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = docs.where(has_words).withColumn(key_col, text_key())
    distinct_docs = top_n_per_group(
        keyed, [key_col], [F.asc_nulls_last("doc_id")], 1, rank_col
    )
    representative_keys = components.where("leads").select(
        F.col("text_key").alias(key_col)
    )
    deduplicated = distinct_docs.join(representative_keys, key_col, "left_semi").drop(
        key_col, rank_col
    )
    return deduplicated.union(docs.where(~has_words))


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each matching pair of distinct texts once.

    The columns are ``doc_a``, ``doc_b``, ``overlap`` and ``jaccard``. A text is identified by the
    lowest ``doc_id`` among its exact duplicates. A group of n near-duplicates yields up to n^2/2
    pairs, so prefer :func:`with_similarity_classes` unless the pairs themselves are needed.
    """

    def build_pairs() -> DataFrame:
        matrix = _build_incidence_matrix(docs, similarity)
        schema = "a long, b long, overlap long, jaccard double"
        stripes = _assign_stripes(_block_members(matrix), similarity.stripe_rows)
        pairs = _multiply(matrix, stripes, similarity, _tile_pairs, schema)
        ids = _text_metadata(docs, matrix).select("node", "first_id")
        for side in "ab":
            pairs = pairs.join(ids.toDF(side, f"id_{side}"), side)
        sorted_ids = F.array_sort(F.array("id_a", "id_b"))
        return pairs.select(
            sorted_ids[0].alias("doc_a"),
            sorted_ids[1].alias("doc_b"),
            "overlap",
            "jaccard",
        )

    return materialize_and_clean_up(build_pairs)


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return one row per distinct text with words. ``leads`` flags each component's representative."""
    matrix = _build_incidence_matrix(docs, similarity)
    members = _block_members(matrix)
    stripes = _assign_stripes(members, similarity.stripe_rows)

    def build_forest(stripe_plan: DataFrame) -> DataFrame:
        return _multiply(
            matrix, stripe_plan, similarity, _tile_spanning_forest, _FOREST
        )

    def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
        return settle(
            with_connected_components(
                nodes, "node", edges.select("node", "root"), "class", "size"
            )
        )

    def link_components(labelled_members: DataFrame) -> DataFrame:
        return build_forest(
            _assign_stripes(
                _mark_heaviest_class(labelled_members), similarity.stripe_rows
            )
        )

    if stripes.where("last_partner > 1").isEmpty():
        forest = build_forest(stripes)
    elif count_links:
        cliques = find_cliques(
            matrix, members, similarity.ratio(), similarity.stripe_rows
        )
        members_with_root = members.join(cliques.select("node", "root"), "node", "left")
        labelled_members = members_with_root.withColumn(
            "class", F.coalesce("root", "node")
        ).drop("root")
        forest = cliques.union(link_components(labelled_members))
    else:
        adjacent_forest = build_forest(
            _assign_adjacent_stripes(members, similarity.stripe_rows)
        )
        forest = adjacent_forest.union(
            link_components(with_components(members.drop("class"), adjacent_forest))
        )

    link_counts = forest.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    texts = with_components(
        _text_metadata(docs, matrix).join(link_counts, "node", "left"), forest
    )
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "text_key")
    representatives = texts.groupBy("class").agg(F.min(sort_key).alias("leader"))
    return skew_aware_join(texts, representatives, ["class"]).select(
        "text_key",
        "n_shingles",
        F.col("leader.first_id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("leader.text_key") == F.col("text_key")).alias("leads"),
    )


def _text_metadata(docs: DataFrame, matrix: DataFrame) -> DataFrame:
    ids = docs.groupBy(text_key().alias("text_key")).agg(
        F.min("doc_id").alias("first_id")
    )
    return matrix.drop("grams", "n_prefix", "n_head").join(ids, "text_key")


def _build_incidence_matrix(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the incidence matrix, pruning entries that cannot contribute to a match."""
    blocks = BlockedCorpus(docs.select("text"), similarity.block_bytes)
    n_shards = blocks.count

    def hash_block_shingles(block: Block) -> np.ndarray:
        return np.concatenate(
            [_hash_shingles(batch, similarity)[0] for batch in slice_texts(block.texts)]
        )

    def build_rows(block: Block) -> pa.Table:
        estimate_counts = make_count_estimator(block, n_shards)
        tables = [
            pa.table(_rows(batch, similarity, estimate_counts))
            for batch in slice_texts(block.texts)
        ]
        return pa.concat_tables(tables).append_column("copies", [block.copies])

    matrix = blocks.map(
        build_rows, _MATRIX, build_count_min_sketch(blocks, hash_block_shingles)
    ).where("n_shingles > 0")
    return settle(matrix.withColumn("node", F.monotonically_increasing_id()))


def _hash_shingles(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array and per-text offsets."""
    words = Texts.of(texts).lower().words()
    window_sizes = np.minimum(words.counts(), similarity.shingle_words)
    n_shingles = np.where(window_sizes > 0, words.counts() - window_sizes + 1, 0)
    text_indices = parent_indices(lengths_to_offsets(n_shingles))
    hashes = rolling_hashes(
        words.hashes(),
        concat_ranges(words.bounds[:-1], n_shingles),
        window_sizes[text_indices],
    )
    is_first = ~pd.Index(hashes + mix64(text_indices.view(np.uint64))).duplicated()
    return hashes[is_first], lengths_to_offsets(
        segment_sums(is_first, lengths_to_offsets(n_shingles))
    )


def _rows(
    texts: pa.Array,
    similarity: SimilarityConfig,
    estimate_counts: Callable[[np.ndarray], np.ndarray],
) -> Columns:
    """Build matrix rows with the potentially shared shingles of each matchable text, rarest first."""
    hashes, offsets = _hash_shingles(texts, similarity)
    sizes = np.diff(offsets)
    text_indices = parent_indices(offsets)
    counts = estimate_counts(hashes)
    numerator, denominator = similarity.ratio()
    n_shared = segment_sums(counts > 1, offsets)
    min_overlaps = -(-sizes * numerator // denominator), -(
        -sizes * 2 * numerator // (numerator + denominator)
    )
    n_prefix, n_head = (
        np.maximum(n_shared - min_overlap + 1, 0) for min_overlap in min_overlaps
    )
    keep_mask = (counts > 1) & (n_prefix > 0)[text_indices]
    order = np.lexsort((hashes[keep_mask], counts[keep_mask], text_indices[keep_mask]))
    return {
        "text_key": [
            hashlib.sha256(text).digest()[:TEXT_KEY_BYTES]
            for text in to_utf8_bytes(texts)
        ],
        "n_shingles": sizes,
        "grams": to_list_array(
            hashes[keep_mask][order].view(np.int64),
            lengths_to_offsets(segment_sums(keep_mask, offsets)),
        ),
        "n_prefix": n_prefix,
        "n_head": n_head,
    }


@dataclass(frozen=True)
class _TileLinks:
    """The matching pairs in a tile. ``a`` and ``b`` are row indices into ``tile``."""

    tile: pa.Table
    a: np.ndarray
    b: np.ndarray
    overlap: np.ndarray


def _block_members(matrix: DataFrame) -> DataFrame:
    """Assign rows (``node``) to blocks (``leader``), with at most one block per prefix column.

    Links within a ``class`` are already known and are not reported. Each row starts in its own class.
    """
    weight = F.ceil(F.size("grams") / _ENTRIES_PER_ROW).alias("weight")
    gram = F.posexplode(F.slice("grams", 1, F.col("n_prefix"))).alias("at", "gram")
    prefixes = matrix.where("n_prefix > 0").select("node", "n_head", weight, gram)
    is_active = F.bool_or(F.col("at") < F.col("n_head")).alias("active")
    shared_grams = (
        prefixes.groupBy("gram")
        .agg(F.min("node").alias("leader"), F.count("*").alias("n"), is_active)
        .where("n > 1 AND active")
    )
    members = skew_aware_join(prefixes, shared_grams.select("gram", "leader"), ["gram"])
    members = settle(members.groupBy("leader", "node", "weight").agg(is_active))
    return members.withColumns({"class": F.col("node"), "joined": F.lit(False)})


def _mark_heaviest_class(members: DataFrame) -> DataFrame:
    """In each block, mark the multi-row ``class`` with the highest total weight as ``joined``."""
    heaviest = (
        members.groupBy("leader", "class")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
        .where("n > 1")
        .groupBy("leader")
        .agg(F.max(F.struct("weight", "class")).alias("heaviest"))
    )
    is_joined = F.col("class").eqNullSafe(F.col("heaviest.class"))
    # Materialize, or the next aggregation by leader would stop this join from splitting skewed blocks.
    return settle(
        skew_aware_join(members, heaviest, ["leader"], "left").withColumn(
            "joined", is_joined
        )
    )


def _assign_stripes(members: DataFrame, stripe_rows: int) -> DataFrame:
    """Assign each member a ``stripe`` and the range of stripes to compare it with.

    The range runs from ``first_partner`` to ``last_partner``. Active stripes are numbered from 0
    and compared with all stripes. Stripes of ``joined`` rows come before them and inactive stripes
    after, since neither group needs to be compared with itself.
    """
    is_joined = F.col("joined")
    is_active = ~is_joined & F.col("active")
    is_idle = ~is_joined & ~F.col("active")
    n_joined, n_active, n_idle = map(F.col, ("n_joined", "n_active", "n_idle"))

    def count_stripes(condition: Column, name: str) -> Column:
        weight = F.sum(F.when(condition, F.col("weight")).otherwise(0))
        return F.least(F.ceil(weight / stripe_rows), F.count_if(condition)).alias(name)

    def hash_bucket(n_buckets: Column) -> Column:
        return F.pmod(F.xxhash64("node"), n_buckets)

    stripe_counts = members.groupBy("leader").agg(
        count_stripes(is_joined, "n_joined"),
        count_stripes(is_active, "n_active"),
        count_stripes(is_idle, "n_idle"),
    )
    stripe = F.when(is_joined, -1 - hash_bucket(n_joined)).when(
        is_idle, n_active + hash_bucket(n_idle)
    )
    stripe_columns = {
        "stripe": stripe.otherwise(hash_bucket(n_active)),
        "first_partner": F.when(is_joined, 0).otherwise(-n_joined),
        "last_partner": F.when(is_idle, n_active - 1).otherwise(n_active + n_idle - 1),
    }
    assigned = skew_aware_join(members, stripe_counts, ["leader"]).withColumns(
        stripe_columns
    )
    return assigned.where("first_partner <= last_partner").select("node", *_STRIPE)


def _assign_adjacent_stripes(members: DataFrame, stripe_rows: int) -> DataFrame:
    """Assign stripes so that each is compared only with itself and its two neighbours."""
    return _assign_stripes(
        members.withColumn("active", F.lit(True)), stripe_rows
    ).withColumns(
        {
            "first_partner": F.greatest("first_partner", F.col("stripe") - 1),
            "last_partner": F.least("last_partner", F.col("stripe") + 1),
        }
    )


def _multiply(
    matrix: DataFrame,
    stripes: DataFrame,
    similarity: SimilarityConfig,
    report: Callable[[_TileLinks], Columns],
    schema: str,
) -> DataFrame:
    """Multiply each stripe with its partners and apply ``report`` to each tile's links.

    Each link is reported in only one tile.
    """
    blocks_by_node = stripes.groupBy("node").agg(
        F.collect_list(F.struct(*_STRIPE)).alias("blocks")
    )
    tiles = (
        matrix.where("n_prefix > 0")
        .select("node", "copies", "n_shingles", "grams")
        .join(blocks_by_node, "node")
        .select("*", F.inline("blocks"))
        .withColumn(
            "blocks",
            F.filter("blocks", lambda block: block["leader"] < F.col("leader")),
        )
        .withColumn("earlier", F.col("blocks.leader"))
        .withColumn(
            "active_earlier",
            F.filter("blocks", lambda block: block["active"])["leader"],
        )
        .withColumn("partner", F.explode(F.sequence("first_partner", "last_partner")))
        .withColumns(
            {
                "low": F.least("stripe", "partner"),
                "high": F.greatest("stripe", "partner"),
            }
        )
        .drop("blocks", "first_partner", "last_partner", "partner")
        .groupBy("leader", "low", "high")
    )
    output_schema = arrow_schema(schema)

    def process_tile(tile: pa.Table) -> pa.Table:
        return to_arrow_table(report(_find_tile_links(tile, similarity)), output_schema)

    return settle(tiles.applyInArrow(process_tile, schema))


def _find_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> _TileLinks:
    stripe = tile["stripe"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(stripe == low)
    right = np.flatnonzero(stripe == high)

    def count_shared(left_col: str, right_col: str) -> np.ndarray:
        sets = tile[left_col].take(left), tile[right_col].take(right)
        return count_overlaps(*map(Incidence.of, sets))

    overlaps = count_shared("grams", "grams")
    numerator, denominator = similarity.ratio()
    is_match = overlaps * (numerator + denominator) >= numerator * (
        sizes[left, None] + sizes[right]
    )
    classes = tile["class"].to_numpy()
    is_active = tile["active"].to_numpy()
    is_match &= (classes[left, None] != classes[right]) & (
        is_active[left, None] | is_active[right]
    )
    if low == high:
        is_match = np.triu(is_match, 1)
    if is_match.any() and len(pc.list_flatten(tile["active_earlier"])):
        # Skip pairs that are also compared in a block with a lower leader, which reports them.
        is_match &= (
            count_shared("active_earlier", "earlier")
            + count_shared("earlier", "active_earlier")
            == 0
        )
    a, b = np.nonzero(is_match)
    return _TileLinks(tile, left[a], right[b], overlaps[a, b])


def _tile_spanning_forest(links: _TileLinks) -> Columns:
    """Reduce a tile's links to one row per linked text, with its root and number of matching rows."""
    nodes = links.tile["node"].to_numpy()
    copies = links.tile["copies"].to_numpy()
    src = np.append(links.a, links.b)
    dst = np.append(links.b, links.a)
    n_links = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = nodes[connected_components(len(nodes), links.a, links.b)]
    return {
        "node": nodes[n_links > 0],
        "root": roots[n_links > 0],
        "n_links": n_links[n_links > 0],
    }


def _tile_pairs(links: _TileLinks) -> Columns:
    nodes = links.tile["node"].to_numpy()
    sizes = links.tile["n_shingles"].to_numpy()
    union_sizes = sizes[links.a] + sizes[links.b] - links.overlap
    return {
        "a": nodes[links.a],
        "b": nodes[links.b],
        "overlap": links.overlap,
        "jaccard": links.overlap / union_sizes,
    }
