"""Find connected components of near-duplicate documents without enumerating all pairs within a component."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    md5,
    octet_length,
    struct,
    unhex,
)

from careloop.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    counts_to_group_ids,
    slice_by_weight,
    concat_ranges,
    run_offsets,
)
from careloop.llm.execution import group_by_partition_id, settle, text_or_empty
from careloop.llm.jaccard.segments import (
    ENTRY_DTYPE,
    Segments,
    JaccardThreshold,
    find_matching_clusters,
)
from careloop.llm.jaccard.sets import BLOCK_BYTES, read_sets, build_shingle_sets
from careloop.operators.graphs import connected_components
from careloop.operators.keyed import salted_join
from careloop.session import get_task_count

_ROW_BYTES = 64
# Target number of shingles a task processes at once when indexing, or per side when verifying.
_TASK_SHINGLES = 2**18


def near_duplicate_classes(
    documents: DataFrame, similarity: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return one row per document with doc_id, n_shingles, component_id and component_size.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, after ASCII lowercasing and
    splitting on ASCII whitespace. A shorter text yields one shingle. Two documents match if the Jaccard
    similarity of their sets is at least ``similarity``, and ``component_id`` is the smallest doc_id in a
    connected component of matches. The result is exact, barring collisions of the 64-bit shingle hashes.

    Null and blank texts match nothing. Repeated rows count as duplicates, and rows that share only their id
    are separate documents. Rows with a null id can match, but null ids are skipped when choosing the
    smallest doc_id. Other columns are ignored.
    """
    members = _assign_duplicate_classes(documents, similarity, shingle_words)
    class_stats = members.groupBy("class_id").agg(
        F.min("doc_id").alias("lowest"), count("*").alias("members")
    )
    return salted_join(
        members, class_stats, ["class_id"], "inner", by="doc_id"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "IF(size = 0, doc_id, lowest) AS component_id",
        "IF(size = 0, 1, members) AS component_size",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep exactly one full row per near-duplicate class, choosing the smallest doc_id (nulls last).

    Rows with null or blank text are only deduplicated on id and text.
    """
    members = _assign_duplicate_classes(documents, similarity, shingle_words)
    representatives = members.groupBy(
        "class_id", expr("IF(size = 0, doc_id, NULL)")
    ).agg(
        expr(
            "min_by(struct(doc_id, digest), struct(doc_id IS NULL, doc_id, digest)) AS identity"
        )
    )
    keyed_rows = documents.select(
        struct("doc_id", _text_digest()).alias("identity"), struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    deduplicated = keyed_rows.withColumn("copy", row_number).where("copy = 1")
    return deduplicated.join(representatives, "identity", "left_semi").select("row.*")


def _text_digest() -> Column:
    return unhex(md5(text_or_empty("text"))).alias("digest")


def _assign_duplicate_classes(
    documents: DataFrame, similarity: float, shingle_words: int
) -> DataFrame:
    """Return the doc_id, text digest, shingle set size and class id of each row."""
    threshold = JaccardThreshold(similarity)
    num_tasks = get_task_count(documents.sparkSession)
    texts = documents.select(
        "doc_id", _text_digest(), text_or_empty("text").alias("text")
    )
    members = settle(
        texts.select(
            "doc_id", "digest", (octet_length("text") + _ROW_BYTES).alias("bytes")
        )
    )
    num_blocks = max(
        num_tasks, (members.agg(F.sum("bytes")).first()[0] or 0) // BLOCK_BYTES
    )
    sets = settle(
        build_shingle_sets(texts.drop("doc_id"), num_blocks, shingle_words, threshold)
    )

    eligible_sets = sets.where("n_shared > 0")
    leader_edges = settle(_cluster_by_leader(eligible_sets, threshold))
    clustered = eligible_sets.join(leader_edges, "set_id", "left").withColumn(
        "cluster", coalesce("leader", "set_id")
    )
    candidates = settle(
        _find_candidate_cluster_pairs(eligible_sets, clustered, threshold)
    )
    edges = (
        _verify_candidate_pairs(candidates, clustered, threshold)
        .union(leader_edges)
        .toDF("node", "other")
    )

    components = connected_components(edges).withColumnRenamed("node", "set_id")
    classes = sets.join(components, "set_id", "left").select(
        "digest", "size", coalesce("component", "set_id").alias("class_id")
    )
    return settle(
        salted_join(members.drop("bytes"), classes, ["digest"], "inner", by="doc_id")
    )


def _cluster_by_leader(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Assign sets to a leader, the most typical set for one of their anchor segments, if they meet the threshold.

    A leader and its assigned sets form a *cluster*, which is known to be connected. The full index then only
    searches for matches between clusters, so near duplicates need a linear, not quadratic, number of comparisons.
    """
    anchors = sets.select("set_id", explode("anchors").alias("anchor"))
    leaders = anchors.groupBy("anchor").agg(F.min("set_id").alias("leader"))
    candidate_leaders = (
        salted_join(anchors, leaders, ["anchor"], "inner", by="set_id")
        .where("leader < set_id")
        .groupBy("set_id")
        .agg(collect_set("leader").alias("leaders"))
    )
    pairs = settle(
        sets.join(candidate_leaders, "set_id").select(
            "set_id", "size", "shingles", explode("leaders").alias("leader")
        )
    )
    leader_sets = sets.selectExpr(
        "set_id AS leader", "size AS leader_size", "shingles AS leader_shingles"
    )
    overlap = F.size(array_intersect("shingles", "leader_shingles")).cast("long")
    return (
        salted_join(pairs, leader_sets, ["leader"], "inner", by="set_id")
        .where(threshold.is_met(overlap, col("size"), col("leader_size")))
        .groupBy("set_id")
        .agg(F.min("leader").alias("leader"))
    )


def _find_candidate_cluster_pairs(
    sets: DataFrame, clustered: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Index and probe all sets, and return the cluster pairs (``host``, ``guest``) that may contain a match."""
    crowded_bands = [
        row[0] for row in sets.select(explode("crowded_bands")).distinct().collect()
    ]
    num_buckets = max(
        get_task_count(sets.sparkSession),
        (sets.agg(F.sum("n_shared")).first()[0] or 0) // (2 * _TASK_SHINGLES),
    )
    entries = clustered.select(
        "cluster", "size", "n_shared", "shingles", "frequencies"
    ).mapInArrow(
        partial(_bucket_entries, threshold, crowded_bands, num_buckets),
        "bucket int, probes boolean, entries binary",
    )
    by_bucket = group_by_partition_id(entries, "bucket", num_buckets)
    return by_bucket.applyInArrow(_match_entries, "host long, guest long").distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, clustered: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the candidate pairs in which at least one ``host`` set matches a ``guest`` set.

    Guest sets (the probe side) are shuffled to their host cluster (the build side). To limit task size, the
    host side is split into ``cells`` partitions and the guest side into ``lanes``, with one task per combination.
    """

    def verify_group(group: pa.Table) -> pa.Table:
        return _find_linked_clusters(threshold, group)

    candidate_clusters = candidates.select(
        explode(array("host", "guest")).alias("cluster")
    ).distinct()
    sets = clustered.select("cluster", "set_id", "size", "n_shared", "shingles")
    sets = settle(sets.join(settle(candidate_clusters), "cluster", "left_semi"))
    probe_sets = sets.withColumnRenamed("cluster", "guest").join(candidates, "guest")
    combined_sets = probe_sets.unionByName(
        sets.withColumnRenamed("cluster", "host"), allowMissingColumns=True
    )
    partition_counts = combined_sets.groupBy("host").agg(
        expr(
            f"ceil(sum(n_shared) FILTER (WHERE guest IS NULL) / {_TASK_SHINGLES}) AS cells"
        ),
        expr(
            f"ceil(sum(n_shared) FILTER (WHERE guest IS NOT NULL) / {_TASK_SHINGLES}) AS lanes"
        ),
    )
    task_ids_sql = """IF(guest IS NULL,
        sequence(pmod(xxhash64(set_id), cells), cells * lanes - 1, cells),
        transform(sequence(0, cells - 1), cell -> pmod(xxhash64(set_id), lanes) * cells + cell))"""
    return (
        combined_sets.join(settle(partition_counts.dropna()), "host")
        .selectExpr(
            "host", f"explode({task_ids_sql}) AS task", "guest", "size", "shingles"
        )
        .groupBy("host", "task")
        .applyInArrow(verify_group, "host long, guest long")
    )


def _bucket_entries(
    threshold: JaccardThreshold,
    crowded_bands: list[int],
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield postings and probes packed into one value per bucket, as one row per entry would triple the shuffle."""
    for batch in batches:
        for rows in slice_by_weight(batch["n_shared"].to_numpy(), _TASK_SHINGLES):
            segments = Segments(read_sets(batch[rows]), threshold)
            clusters = batch["cluster"][rows].to_numpy()
            for is_probe, entries in enumerate(
                [segments.listings(clusters, crowded_bands), segments.probes(clusters)]
            ):
                bucket_ids = entries["signature"].view(np.int64) % buckets
                order = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids))) & (
                    2**32 - 1
                )
                offsets = run_offsets(bucket_ids[order])
                yield pa.record_batch(
                    {
                        "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32),
                        "probes": np.full(len(offsets) - 1, bool(is_probe)),
                        "entries": to_binary_array(entries[order], offsets),
                    }
                )


def _match_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    postings, probes = [], []
    for batch in batches:
        postings.append(
            flatten_bytes(batch["entries"].filter(pc.invert(batch["probes"])))[0].view(
                ENTRY_DTYPE
            )
        )
        probes.append(
            flatten_bytes(batch["entries"].filter(batch["probes"]))[0].view(ENTRY_DTYPE)
        )
    for host_ids, guest_ids in find_matching_clusters(
        np.concatenate(postings), np.concatenate(probes)
    ):
        yield pa.record_batch({"host": host_ids, "guest": guest_ids})


def _find_linked_clusters(threshold: JaccardThreshold, group: pa.Table) -> pa.Table:
    """Compare each ``guest`` set with all ``host`` sets at once, skipping a guest cluster after its first match."""
    build_sets = group.filter(group["guest"].is_null())
    probe_sets = group.filter(group["guest"].is_valid())
    build_shingles, build_offsets = flatten_lists(build_sets["shingles"])
    order = np.argsort(build_shingles)
    build_shingles = build_shingles[order]
    build_rows = counts_to_group_ids(np.diff(build_offsets))[order]
    build_sizes = build_sets["size"].to_numpy()
    probe_shingles, probe_offsets = flatten_lists(probe_sets["shingles"])
    matched_rows = {}
    for i, (cluster_id, size) in enumerate(
        zip(
            probe_sets["guest"].to_pylist(), probe_sets["size"].to_pylist(), strict=True
        )
    ):
        if cluster_id not in matched_rows:
            shingles = probe_shingles[probe_offsets[i] : probe_offsets[i + 1]]
            starts = np.searchsorted(build_shingles, shingles, "left")
            ends = np.searchsorted(build_shingles, shingles, "right")
            overlap = np.bincount(
                build_rows[concat_ranges(starts, ends - starts)],
                minlength=len(build_sets),
            )
            if threshold.is_met(overlap, build_sizes, size).any():
                matched_rows[cluster_id] = i
    return probe_sets.select(["host", "guest"]).take(
        pa.array(matched_rows.values(), pa.int64())
    )
