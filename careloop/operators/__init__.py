"""Reusable DataFrame transformations used to build the jobs.

``keyed``, ``slicing``, ``ordered``, ``standing`` and ``graphs`` are domain-agnostic.
They let the other modules handle data skew, where a single key holds a large share of all rows.
"""
