"""An exact Jaccard self-join on word shingles, which groups documents into classes of near duplicates.

``sets`` builds the shingle sets and computes shingle frequencies, ``segments`` implements the pigeonhole
index, and ``join`` verifies candidate pairs and computes connected components.
"""

from careloop.llm.jaccard.join import drop_near_duplicates, near_duplicate_classes

__all__ = ["drop_near_duplicates", "near_duplicate_classes"]
