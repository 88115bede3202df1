"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch each document by its smallest shingle hashes. Documents with identical shingle sets share one representative.
2. Build an inverted index of sketch values to find overlapping documents. Near-duplicates share at least t posting
   lists, so each document can be dropped from its t - 1 longest. This prunes common phrases and boilerplate.
3. Compare the documents of each posting list in *tiles* of bounded size. Each tile counts overlaps, filters candidate
   pairs by the sketch of their union, and verifies them on the full sets. It emits only edges that merge components.

Document pairs are never materialized as rows. The first pass assigns each document to one tile of its longest posting
list, and replicates a few pivot documents to all tiles of that list; this connects a group of any size in linear work.
The second pass compares documents that still share a list but not a component, so that no edge is missed.
"""

from pyspark.sql import DataFrame

from ledgercast.errors import SettingsError
from ledgercast.functions.sql import columns
from ledgercast.llm.components import connected_components, with_component_id
from ledgercast.llm.corpus import (
    store,
    select_texts,
    with_group_aggregates,
    exclude_documents,
)
from ledgercast.llm.sketches import SimilaritySettings

BLOCK_DOCUMENTS = 400
SHINGLES_PER_SLOT = (
    1000  # when sizing blocks, a document takes one extra slot per this many shingles
)
NUM_PIVOTS = 8
LARGE_COMPONENT_SIZE = 32


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_size: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, shingle set size ``n_shingles``, and ``component_id``, the smallest id in its component.

    Words are split on whitespace, with A-Z lowercased. A tile has at most two blocks of about ``block_size`` documents.

    A text that is null or has no words has an empty shingle set and matches nothing. Long texts are not truncated, and
    the similarity threshold is inclusive. Null ids, duplicate ids and extra columns are handled as in ``select_texts``.
    Empty input returns no rows.
    """
    if (
        similarity.shingle_words < 1
        or not 0 < similarity.percent <= 100
        or not similarity.sure_runs(1)
    ):
        raise SettingsError(f"{similarity} cannot find the pairs that it asks for")
    texts = select_texts(docs)
    schema = "doc_id long, n_shingles long, digest binary, keys array<long>"
    sketches = store(texts.mapInArrow(similarity.sketch_batches, schema))
    non_empty = sketches.filter("n_shingles > 0").select("doc_id", "digest")
    exact_matches = with_group_aggregates(
        non_empty,
        ["digest"],
        having="copies > 1",
        copies="count(*)",
        original="min(doc_id)",
    )
    exact_duplicates = store(
        exact_matches.filter("doc_id <> original").select("doc_id", "original")
    )

    postings = _build_postings(
        sketches.join(exact_duplicates, "doc_id", "left_anti"), similarity
    )
    candidates = store(
        postings.groupBy("doc_id", "n_shingles").agg(
            *columns(home="max(struct(length, key)).key")
        )
    )
    candidate_texts = texts.join(candidates, "doc_id", "left_semi")
    shingle_sets = store(
        candidate_texts.mapInArrow(
            similarity.set_batches, "doc_id long, shingles binary"
        )
    )

    def find_edges(tile_assignments: DataFrame) -> DataFrame:
        tiles = tile_assignments.join(shingle_sets, "doc_id").groupBy("tile")
        return tiles.applyInArrow(
            lambda tile: similarity.link_tile(tile), "doc_id long, component_id long"
        )

    primary_blocks = _assign_blocks(
        candidates.selectExpr("*", "home AS cell"), block_size
    )
    components = connected_components(
        find_edges(_assign_first_pass_tiles(primary_blocks, postings))
    )
    unresolved = _get_unresolved_postings(postings, primary_blocks, components)
    if not unresolved.isEmpty():
        components = connected_components(
            components.union(
                find_edges(_assign_second_pass_tiles(unresolved, block_size))
            )
        )

    representatives = sketches.join(exact_duplicates, "doc_id", "left").selectExpr(
        "doc_id AS own_id", "n_shingles", "coalesce(original, doc_id) AS doc_id"
    )
    return with_component_id(representatives, components).selectExpr(
        "own_id AS doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_duplicate_groups``, preserving all columns."""
    return exclude_documents(
        docs, find_duplicate_groups(docs, similarity).filter("doc_id <> component_id")
    )


def _build_postings(sketches: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Build pruned posting lists in which near-duplicates are guaranteed to co-occur, with each list's ``length``."""
    postings = sketches.selectExpr("doc_id", "n_shingles", "explode(keys) AS key")
    pruned = (
        with_group_aggregates(postings, ["key"], having="length > 1", length="count(*)")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY doc_id ORDER BY length DESC, key) AS place",
        )
        .filter(f"place >= {similarity.sure_keys_sql('n_shingles')}")
        .select(*postings.columns)
    )
    return store(
        with_group_aggregates(
            store(pruned), ["key"], having="length > 1", length="count(*)"
        )
    )


def _assign_blocks(candidates: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each ``cell`` into blocks of bounded size, adding the count ``blocks`` and the index ``block``."""
    n_blocks_sql = f"ceil(sum(1 + n_shingles DIV {SHINGLES_PER_SLOT}) / {block_size})"
    with_block_counts = with_group_aggregates(candidates, ["cell"], blocks=n_blocks_sql)
    return store(
        with_block_counts.selectExpr("*", "pmod(xxhash64(doc_id), blocks) AS block")
    )


def _assign_first_pass_tiles(
    primary_blocks: DataFrame, postings: DataFrame
) -> DataFrame:
    """Assign each primary block to its own tile, along with pivots sampled from its whole posting list."""
    pivots = (
        postings.filter(f"pmod(xxhash64(doc_id, key), length) < {NUM_PIVOTS}")
        .selectExpr("doc_id", "key AS cell")
        .join(primary_blocks.select("cell", "block").distinct(), "cell")
    )
    assignments = primary_blocks.select(*pivots.columns).union(pivots).distinct()
    return assignments.selectExpr(
        "doc_id", "doc_id AS component_id", "xxhash64(cell, block) AS tile", "0 AS side"
    )


def _get_unresolved_postings(
    postings: DataFrame, primary_blocks: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the postings of lists whose documents span both multiple components and multiple first-pass tiles."""
    assignments = with_component_id(
        primary_blocks.selectExpr("doc_id", "home", "xxhash64(cell, block) AS tile"),
        components,
    )
    assigned_postings = store(postings.join(assignments, "doc_id"))
    unresolved_sql = "min(component_id) < max(component_id) AND min(tile) < max(tile)"
    unresolved = with_group_aggregates(
        assigned_postings, ["key"], having="divided", divided=unresolved_sql
    )
    return store(
        unresolved.select("key", "doc_id", "n_shingles", "home", "component_id")
    )


def _assign_second_pass_tiles(unresolved: DataFrame, block_size: int) -> DataFrame:
    """Assign a tile to each pair of blocks whose cells share a posting list, unless both are in the same component.

    A cell groups documents by primary list (``home``). A large component gets its own cells, which need not be
    compared with each other.
    """
    candidates = unresolved.groupBy("doc_id", "n_shingles", "home", "component_id").agg(
        *columns(keys="collect_list(key)")
    )
    cells = _assign_blocks(
        with_group_aggregates(store(candidates), ["component_id"], relatives="count(*)")
        .selectExpr(
            "*",
            f"IF(relatives >= {LARGE_COMPONENT_SIZE}, component_id, NULL) AS united",
        )
        .selectExpr("*", "xxhash64(home, united) AS cell"),
        block_size,
    )
    cell_keys = store(
        cells.selectExpr("explode(keys) AS key", "cell", "united", "blocks").distinct()
    )
    cell_pairs = (
        cell_keys.join(
            cell_keys.toDF("key", "other", "other_united", "other_blocks"), "key"
        )
        .filter("(united = other_united) IS NOT TRUE")
        .select("cell", "other", "other_blocks")
        .distinct()
    )
    return (
        cells.join(store(cell_pairs), "cell")
        .selectExpr("*", "explode(sequence(0L, other_blocks - 1)) AS other_block")
        .selectExpr(
            "*",
            "xxhash64(cell, block) AS mine",
            "xxhash64(other, other_block) AS theirs",
        )
        .selectExpr(
            "doc_id",
            "component_id",
            "xxhash64(least(mine, theirs), greatest(mine, theirs)) AS tile",
            "int(mine > theirs) - int(mine < theirs) AS side",
        )
    )
