"""The vectorized search that :mod:`careloop.operators.standing` runs inside each task."""

import numpy as np
import pyarrow as pa


def search_groups(table: pa.Table, group_cols: list[str]) -> pa.Table:
    """Return the probes matched within their group, with the id, position and seq of each match.

    A partial group covers only one slice of its key. It also emits its unmatched probes and the
    intervals of its last active versions, both with null match columns, for the cross-slice search.
    """
    table = table.sort_by(
        [(name, "ascending") for name in (*group_cols, "position", "is_mark", "id")]
    )
    group_ids = np.cumsum(
        _is_run_start(*(table[name].to_numpy() for name in group_cols))
    )
    is_version, is_partial, start, end = (
        table[name].to_numpy()
        for name in ("is_mark", "is_partial", "from_seq", "until_seq")
    )
    version_idx = np.flatnonzero(is_version)
    probe_idx = np.flatnonzero(~is_version)

    match = _find_last_active_marks(
        version_idx,
        group_ids,
        start,
        end,
        group_ids[probe_idx],
        start[probe_idx],
        probe_idx,
    )
    output_mask = (match >= 0) | is_partial[probe_idx]
    probe_results = _append_match_columns(
        table.take(probe_idx[output_mask]), table, match[output_mask]
    )

    last_active, interval_start, interval_end = _get_last_active_intervals(
        version_idx[is_partial[version_idx]], group_ids, start, end
    )
    intervals = table.take(last_active)
    for name, values in (("from_seq", interval_start), ("until_seq", interval_end)):
        field_idx = intervals.schema.get_field_index(name)
        intervals = intervals.set_column(
            field_idx, intervals.field(field_idx), pa.array(values)
        )
    return pa.concat_tables(
        [
            probe_results,
            _append_match_columns(intervals, table, np.full(len(last_active), -1)),
        ]
    )


def _find_last_active_marks(
    version_idx, group_ids, start, end, query_group, query_seq, query_idx
):
    """For each query, return the index of its group's last version before ``query_idx`` active at ``query_seq``, or -1.

    The distinct queries form the leaves of a segment tree, and each version covers a range of leaves.
    The tree is traversed bottom-up: at each level, a version is assigned to at most two nodes, and
    each query searches the versions assigned to its ancestor node.
    """
    unique_seqs, seq_rank = np.unique(query_seq, return_inverse=True)
    width = len(unique_seqs) + 1
    stride = len(group_ids) + 1
    leaves, node = np.unique(query_group * width + seq_rank, return_inverse=True)
    low, high = (
        np.searchsorted(
            leaves,
            group_ids[version_idx] * width
            + np.searchsorted(unique_seqs, bound[version_idx]),
        )
        for bound in (start, end)
    )
    best_match = np.full(len(node), -1)
    while (is_nonempty := low < high).any():
        version_idx, low, high = (
            version_idx[is_nonempty],
            low[is_nonempty],
            high[is_nonempty],
        )
        left_keys = (low * stride + version_idx)[low % 2 == 1]
        right_keys = ((high - 1) * stride + version_idx)[high % 2 == 1]
        sorted_keys = np.sort(np.concatenate([[-1], left_keys, right_keys]))
        predecessor = sorted_keys[
            np.searchsorted(sorted_keys, node * stride + query_idx) - 1
        ]
        best_match = np.maximum(best_match, predecessor - node * stride)
        low = (low + 1) // 2
        high = high // 2
        node = node // 2
    return best_match


def _get_last_active_intervals(version_idx, group_ids, start, end):
    """Return ``(index, start, end)`` arrays for the intervals in which a version is its group's last active one."""
    endpoint_group = np.tile(group_ids[version_idx], 2)
    endpoint_seq = np.concatenate([start[version_idx], end[version_idx]])
    order = np.lexsort((endpoint_seq, endpoint_group))
    endpoint_group = endpoint_group[order]
    endpoint_seq = endpoint_seq[order]
    last_active = _find_last_active_marks(
        version_idx, group_ids, start, end, endpoint_group, endpoint_seq, len(group_ids)
    )
    change_mask = _is_run_start(last_active)
    last_active = last_active[change_mask]
    endpoint_seq = endpoint_seq[change_mask]
    # No version is active at a group's last endpoint, so every interval ends within its own group.
    interval_idx = np.flatnonzero(last_active >= 0)
    return (
        last_active[interval_idx],
        endpoint_seq[interval_idx],
        endpoint_seq[interval_idx + 1],
    )


def _is_run_start(*columns):
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    mask = np.ones(len(columns[0]), dtype=bool)
    mask[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return mask


def _append_match_columns(result: pa.Table, table: pa.Table, match) -> pa.Table:
    match_idx = pa.array(match, mask=match < 0)
    for name in ("id", "position", "seq"):
        result = result.append_column(f"match_{name}", table[name].take(match_idx))
    return result
