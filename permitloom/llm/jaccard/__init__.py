"""Exact Jaccard similarity self-join on word shingles, using partition-based signatures."""

from permitloom.llm.jaccard.join import cluster_near_duplicates, drop_near_duplicates
from permitloom.llm.jaccard.shingles import Similarity

__all__ = ["Similarity", "cluster_near_duplicates", "drop_near_duplicates"]
