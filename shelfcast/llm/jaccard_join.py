"""Find groups of near-duplicate documents with an exact Jaccard self-join on word shingles.

Every link (similar pair) is found by the T-occurrence search in ``divide_skip``, run within tiles
of bounded size. The preceding steps assign sets to tiles without introducing false negatives:

1. Deduplicate: documents with identical shingle sets become one node.
2. Prune sets with too many unique shingles to reach the threshold. This eliminates most sets.
3. Apply a prefix filter: with shingles sorted by ascending frequency, similar sets share a shingle
   in their prefixes. Only prefixes are indexed, so boilerplate does not pair unrelated documents.
4. Search each set in a tile built around its home leader, the most typical set it shares a posting
   list with. These tiles overlap, so a near-duplicate cluster of any size is connected in linear time.
5. For posting lists that still span several groups, search the sets outside the largest group against
   the whole list. Each pair of query blocks is compared once rather than in both directions.

``find_similar_pairs`` skips step 4 and searches every set in step 5 to return the individual links.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.divide_skip import SetIndex, link_groups
from shelfcast.llm.rows import prepare_filter_keys, row_key, spare_name, stored
from shelfcast.llm.shingles import (
    set_summary,
    count_shared_shingles,
    shingle_set,
    tag_bits,
)
from shelfcast.llm.text import null_to_empty
from shelfcast.operators.frames import lookup, union_by_name

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Approximate number of query shingles per tile. The same limit applies to candidate shingles.
TILE_SHINGLES = 1_000_000

# Shrink tiles by this factor where that replicates few sets: leader tiles, and tiles with few queries.
_SMALL_TILE_RATIO = 10

# Work per tile can be quadratic in its number of sets, so small sets count as at least this many shingles.
# Small leader tiles add no overhead, whereas small tiles in the last step replicate more candidates.
_LEAST_SIZE_AT_HOME = 1000
_LEAST_SIZE = 100

# One in this many sets is also assigned to a second tile of the same home leader.
_BRIDGE_EVERY = 8

# Roles a set can have in a tile, in search order.
_LEADER, _QUERY, _CANDIDATE = range(3)
_PAIR_TILE = ["home", "block", "slice"]


def _max_missing_shingles(size: Column, threshold: Fraction) -> Column:
    """Return the maximum number of a set's shingles that a similar set can lack."""
    return F.floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )


def _document_sort_key() -> Column:
    """Return the sort key whose minimum identifies a group's representative (``first``) document."""
    return F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row_key")


def _passes_size_filter() -> Column:
    """Check whether a posting is size-compatible with the ``least_size`` and ``most_reach`` bounds on its row."""
    return (F.col("size") <= F.col("most_reach")) & (
        F.col("reach") >= F.col("least_size")
    )


def _build_candidate_sets(
    texts: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``node, set_id, first, size, shingles`` for sets with enough shared shingles to have a match."""
    n_sets, n_shingles = sets.agg(
        F.count("*"), F.zeroifnull(F.sum(F.col("size") * F.col("n_rows")))
    ).first()
    size, bits = F.col("size"), tag_bits(n_sets)
    tagged = sets.filter(size > 0).withColumn("tag", F.shiftright("tag", 64 - bits))
    counted = tagged.join(
        count_shared_shingles(texts, width, n_shingles, bits), "tag", "left"
    )
    # Sets with colliding tags are counted as one set, so their counts cannot be used for pruning.
    n_private = F.when(
        F.count("*").over(Window.partitionBy("tag")) == 1,
        size - F.zeroifnull("n_shared"),
    )
    counted = counted.withColumn("n_private", n_private).fillna(0, "n_private")
    candidates = counted.filter(
        F.col("n_private") <= _max_missing_shingles(size, threshold)
    )
    candidates = stored(candidates.select("first.row_key"), "open-sets")

    nodes = texts.join(
        prepare_filter_keys(candidates), "row_key", "left_semi"
    ).withColumn("set", shingle_set("text", width))
    nodes = nodes.select(
        F.monotonically_increasing_id().alias("node"),
        _document_sort_key().alias("first"),
        "set.*",
    )
    return stored(nodes, "shingle-sets")


def _build_prefix_postings(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``shingle, node, size, reach, leader`` for each shingle that could be the rarest shared with a match.

    ``reach`` is the maximum size of such a match: the later the shingle's position, the fewer remain to
    overlap. A posting list's ``leader`` is the set with the lowest fraction of unique shingles.
    """
    node_shingles = nodes.select("node", "size", F.explode("shingles").alias("shingle"))
    shared = node_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    counted = lookup(node_shingles, shared, "shingle").filter(F.isnotnull("count"))
    # Repartition first: the join scatters each set across tasks, so partial aggregates would hold about one shingle.
    counted = counted.repartition("node").groupBy("node", "size")
    ordered = counted.agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared")
    )

    size = F.col("size")
    n_unique = F.col("size") - F.size("shared")
    prefix = F.slice(
        "shared.shingle",
        1,
        F.greatest(
            _max_missing_shingles(size, threshold) + 1 - n_unique, F.lit(0)
        ).cast("int"),
    )
    prefixes = ordered.select(
        "node", "size", n_unique.alias("n_own"), prefix.alias("front")
    )
    prefixes = prefixes.select(
        "node", "size", "n_own", F.posexplode("front").alias("place", "shingle")
    )
    n_remaining = size - F.col("n_own") - F.col("place")
    max_match_size = (
        F.floor(
            n_remaining
            * (threshold.numerator + threshold.denominator)
            / threshold.numerator
        )
        - size
    )
    prefixes = stored(
        prefixes.select(
            "shingle", "node", "size", "n_own", max_match_size.alias("reach")
        ),
        "rare-shingles",
    )

    list_stats = prefixes.groupBy("shingle").agg(
        F.count("*").alias("length"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.min(F.struct((F.col("n_own") / size).alias("oddness"), "node")).alias(
            "leader"
        ),
    )
    postings = lookup(
        prefixes, list_stats.filter(F.col("length") > 1), "shingle"
    ).filter(_passes_size_filter())
    return stored(
        postings.select("shingle", "node", "size", "reach", "leader"), "postings"
    )


def _assign_tiles(
    rows: DataFrame,
    key: list[str],
    into: str,
    capacity: Column,
    min_size: int = _LEAST_SIZE,
) -> DataFrame:
    """Hash each key's nodes into tiles of about ``capacity`` shingles, adding ``into``, ``n_tiles`` and ``load``."""
    # Cap the minimum size at 1/20 of the capacity so that padding alone cannot fill a small tile.
    total_weight = F.sum(F.greatest("size", F.least(F.lit(min_size), capacity / 20)))
    n_tiles = F.ceil(total_weight / F.max(capacity))
    totals = rows.groupBy(*key).agg(
        n_tiles.alias("n_tiles"), (total_weight / n_tiles).alias("load")
    )
    return lookup(rows, totals, *key).withColumn(
        into, F.pmod(F.xxhash64("node", F.lit(into)), "n_tiles")
    )


def _find_links_in_tiles(
    assignments: DataFrame, tile_key: list[str], nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``group, root`` links in each tile, given assignments of ``tile_key`` and ``node, group, part``."""

    def search_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("part", "ascending"), ("node", "ascending")])
        n_queries = int((rows["part"].to_numpy() < _CANDIDATE).sum())
        links = list(
            link_groups(
                rows["shingles"].to_numpy(),
                rows["group"].to_pylist(),
                n_queries,
                threshold,
            )
        )
        return pa.Table.from_struct_array(
            pa.array(links, pa.struct({"group": pa.int64(), "root": pa.int64()}))
        )

    assignments = assignments.groupBy(*tile_key, "node", "group").agg(
        F.min("part").alias("part")
    )
    tiles = lookup(assignments, nodes.select("node", "shingles"), "node").groupBy(
        *tile_key
    )
    return stored(
        tiles.applyInArrow(search_tile, "group bigint, root bigint"), "similar-sets"
    )


def _link_by_leader(
    home_leaders: DataFrame, nodes: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Find links within the tiles of each home leader.

    The leader is replicated to all its tiles. It may not match its followers (e.g. if it is an excerpt of
    their text), so some followers are also assigned to a second, random tile to keep the cluster connected.
    """

    def make_assignment(block: Column, node_col: str, role: int) -> Column:
        return F.struct(
            block.alias("block"),
            F.col(node_col).alias("node"),
            F.lit(role).alias("part"),
        )

    block = F.col("block")
    bucket = F.pmod(F.xxhash64("node", "home"), F.col("n_tiles") * _BRIDGE_EVERY)
    second_block = F.when(bucket < F.col("n_tiles"), bucket).otherwise(block)
    entries = F.array(
        make_assignment(block, "home", _LEADER),
        make_assignment(block, "node", _QUERY),
        make_assignment(second_block, "node", _QUERY),
    )
    capacity = F.lit(tile_shingles / _SMALL_TILE_RATIO)
    assignments = _assign_tiles(
        home_leaders, ["home"], "block", capacity, _LEAST_SIZE_AT_HOME
    ).select("home", F.inline(entries))
    return _find_links_in_tiles(
        assignments.withColumn("group", F.col("node")),
        ["home", "block"],
        nodes,
        threshold,
    )


def _assign_candidate_tiles(
    postings: DataFrame, is_query: Column, tile_shingles: int
) -> DataFrame:
    """Assign tiles so that two sets on a posting list are compared if either posting satisfies ``is_query``.

    Queries with the same home leader are split into blocks. A candidate is sent once to each block that
    needs it, regardless of how many queries and posting lists it matches there. A query is not sent as a
    candidate to blocks after its own, since their queries are sent to its block instead.
    """
    queries = (
        postings.filter(is_query).select("home", "node", "group", "size").distinct()
    )
    queries = stored(
        _assign_tiles(queries, ["home"], "block", F.lit(tile_shingles)), "query-blocks"
    )
    block_postings = lookup(postings, queries.select("node", "block", "load"), "node")
    block_key = F.struct("home", "block")
    query_bounds = block_postings.filter(is_query).groupBy(
        "shingle", "home", "block", F.col("load").alias("query_load")
    )
    query_bounds = query_bounds.agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    candidate_postings = block_postings.select(
        "shingle",
        "node",
        "group",
        "size",
        "reach",
        F.when(is_query, block_key).alias("own_turn"),
    )
    matches = query_bounds.join(candidate_postings, "shingle").filter(
        _passes_size_filter() & (block_key <= F.coalesce("own_turn", block_key))
    )

    candidates = matches.select(
        "home", "block", "query_load", "node", "group", "size"
    ).distinct()
    capacity = F.greatest("query_load", F.lit(tile_shingles / _SMALL_TILE_RATIO))
    candidates = stored(
        _assign_tiles(candidates, ["home", "block"], "slice", capacity),
        "candidate-sets",
    )
    queries = queries.join(candidates.select(*_PAIR_TILE).distinct(), ["home", "block"])
    assignments = union_by_name(
        [
            queries.withColumn("part", F.lit(_QUERY)),
            candidates.withColumn("part", F.lit(_CANDIDATE)),
        ]
    )
    return assignments.select(*_PAIR_TILE, "node", "group", "part")


def _link_across_groups(
    postings: DataFrame, nodes: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Find the remaining links. Every cross-group pair on a posting list has a set outside the largest group."""
    group_counts = postings.groupBy("shingle", "group").count().groupBy("shingle")
    list_stats = group_counts.agg(
        F.count("*").alias("n_groups"),
        F.max(F.struct("count", "group")).group.alias("largest"),
    )
    mixed_postings = lookup(
        postings, list_stats.filter(F.col("n_groups") > 1), "shingle"
    ).filter(F.isnotnull("largest"))
    mixed_postings = stored(mixed_postings, "mixed-lists")
    assignments = _assign_candidate_tiles(
        mixed_postings, F.col("group") != F.col("largest"), tile_shingles
    )
    return _find_links_in_tiles(assignments, _PAIR_TILE, nodes, threshold)


def _assign_home_leaders(postings: DataFrame) -> DataFrame:
    return stored(
        postings.groupBy("node", "size").agg(F.min("leader").node.alias("home")),
        "set-homes",
    )


def _merge_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each row's ``group`` with the smallest group id in its connected component."""
    roots = connected_components(links).toDF("group", "root")
    return (
        lookup(members, roots, "group")
        .withColumn("group", F.coalesce("root", "group"))
        .drop("root")
    )


def _assign_components(
    nodes: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Return ``set_id, first`` per node, where ``first`` is the representative of its connected component."""
    postings = _build_prefix_postings(nodes, threshold)
    home_leaders = _assign_home_leaders(postings)
    members = nodes.select("node", "set_id", "first", F.col("node").alias("group"))
    members = _merge_groups(
        members, _link_by_leader(home_leaders, nodes, threshold, tile_shingles)
    )

    node_groups = lookup(
        home_leaders.drop("size"), members.select("node", "group"), "node"
    )
    postings = lookup(postings.drop("leader"), node_groups, "node")
    members = _merge_groups(
        members, _link_across_groups(postings, nodes, threshold, tile_shingles)
    )
    representatives = members.groupBy("group").agg(F.min("first").alias("first"))
    return lookup(members.select("set_id", "group"), representatives, "group").drop(
        "group"
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < (fraction := Fraction(threshold).limit_denominator(10_000)) <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    return fraction


def _shingle_documents(
    docs: DataFrame, width: int, threshold: Fraction, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``doc_id, size, set_id`` per row, the distinct sets with their ``first`` document, and the candidate sets."""
    if width < 1:
        raise ValueError("A shingle needs at least one word.")
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        row_key(id_col, text_col).alias("row_key"),
        null_to_empty(text_col).alias("text"),
    )
    rows = texts.withColumn("summary", set_summary("text", width)).select(
        "doc_id", "row_key", "summary.*"
    )
    # Use the row key as the id of an empty set so that texts without words are not treated as duplicates.
    set_id = F.when(F.col("size") > 0, F.col("set_id")).otherwise(
        F.to_json("row_key").cast("binary")
    )
    rows = stored(rows.withColumn("set_id", set_id), "document-sets")

    representative = F.min(_document_sort_key()).alias("first")
    sets = stored(
        rows.groupBy("set_id", "tag", "size").agg(
            representative, F.count("*").alias("n_rows")
        ),
        "distinct-sets",
    )
    return rows, sets, _build_candidate_sets(texts, sets, width, threshold)


def _group_documents(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    tile_shingles: int,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_id, size, set_id`` per row, and the component representative (``first``) per ``set_id``."""
    rows, sets, nodes = _shingle_documents(docs, width, threshold, id_col, text_col)
    representatives = sets.select("set_id", "first").union(
        _assign_components(nodes, threshold, tile_shingles)
    )
    return rows, representatives.groupBy("set_id").agg(F.min("first").alias("first"))


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_shingles: int = TILE_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate documents, returning ``doc_id, n_shingles, component_id`` per row.

    Two documents are linked if the sets of ``width``-word shingles of their full texts have a Jaccard
    similarity of at least ``threshold``. ``component_id`` is the smallest id in the row's connected
    component, including its own. ``tile_shingles`` bounds task memory and does not affect the result.

    Null texts and texts without words have no shingles or links. Every row is grouped by its text and
    returned, even if its id is duplicated or null; ``component_id`` is null only if all ids in the
    component are null. Empty input returns an empty DataFrame. Other columns are not read.
    """
    rows, components = _group_documents(
        docs, width, _to_fraction(threshold), tile_shingles, id_col, text_col
    )
    return lookup(rows, components, "set_id").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_shingles: int = TILE_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties on both id and text are broken arbitrarily.
    """
    rows, components = _group_documents(
        docs, width, _to_fraction(threshold), tile_shingles, id_col, text_col
    )
    key = spare_name("row")
    is_first = (F.col("row_key") == F.col("first.row_key")).alias("is_first")
    key_counts = (
        lookup(rows, components, "set_id")
        .groupBy(F.col("row_key").alias(key), is_first)
        .count()
    )
    duplicates = stored(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1)),
        "surplus-documents",
    )

    docs = docs.withColumn(key, row_key(id_col, text_col))
    deduplicated = docs.join(
        prepare_filter_keys(duplicates.select(key)), key, "left_anti"
    )
    if not (repeated_keys := duplicates.filter("is_first").select(key)).isEmpty():
        deduplicated = deduplicated.union(
            docs.join(
                prepare_filter_keys(repeated_keys), key, "left_semi"
            ).dropDuplicates([key])
        )
    return deduplicated.drop(key)


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_shingles: int = TILE_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the representative document for each row's set.

    Pairs are ``doc_id, other_id, overlap, jaccard``, listed once with the smaller id first. Representatives
    are ``doc_id, representative_id``, so exact duplicates are never expanded into pairs. Edge cases are
    handled as in ``find_near_duplicate_groups``. Prefer that function if only groups are needed: a cluster
    of n distinct near duplicates has O(n^2) pairs, and this function returns them all.
    """
    threshold = _to_fraction(threshold)
    rows, sets, nodes = _shingle_documents(docs, width, threshold, id_col, text_col)
    postings = _build_prefix_postings(nodes, threshold)
    postings = lookup(
        postings, _assign_home_leaders(postings).drop("size"), "node"
    ).withColumn("group", F.col("node"))

    def search_tile(tile: pa.Table) -> pa.Table:
        node_ids, shingles, roles = (
            tile[name].to_numpy() for name in ("node", "shingles", "part")
        )
        is_query = roles == _QUERY
        index = SetIndex(shingles[~is_query])
        candidates = node_ids[~is_query].tolist()
        links = [
            (node, candidates[position], overlap)
            for node, query in zip(
                node_ids[is_query].tolist(), shingles[is_query], strict=True
            )
            for position, overlap in index.similar_to(query, threshold).items()
            if node != candidates[position]
        ]
        link_type = pa.struct(dict.fromkeys(("node", "other", "overlap"), pa.int64()))
        return pa.Table.from_struct_array(pa.array(links, link_type))

    tiles = lookup(
        _assign_candidate_tiles(postings, F.lit(True), tile_shingles),
        nodes.select("node", "shingles"),
        "node",
    )
    links = tiles.groupBy(*_PAIR_TILE).applyInArrow(
        search_tile, "node bigint, other bigint, overlap bigint"
    )
    endpoints = nodes.select("node", F.struct("first", "size"))
    links = lookup(
        lookup(links, endpoints.toDF("node", "one"), "node"),
        endpoints.toDF("other", "another"),
        "other",
    )
    # Links within a block are found in both directions, and duplicate rows become separate nodes that link to each other.
    links = links.filter(F.col("one") != F.col("another")).select(
        F.least("one", "another").alias("one"),
        F.greatest("one", "another").alias("another"),
        "overlap",
    )
    pairs = links.distinct().select(
        F.col("one.first.doc_id"),
        F.col("another.first.doc_id").alias("other_id"),
        "overlap",
        (
            F.col("overlap")
            / (F.col("one.size") + F.col("another.size") - F.col("overlap"))
        ).alias("jaccard"),
    )
    representatives = sets.select(
        "set_id", F.col("first.doc_id").alias("representative_id")
    )
    return pairs, lookup(rows, representatives, "set_id").select(
        "doc_id", "representative_id"
    )
