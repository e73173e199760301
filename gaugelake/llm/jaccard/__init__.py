"""Exact Jaccard self-join over word shingles using set-relation skipping (Wang et al., 2017)."""

from gaugelake.llm.jaccard.join import (
    counted_classes,
    similar_pairs,
    similarity_classes,
)
from gaugelake.llm.jaccard.sets import Similarity

__all__ = ["Similarity", "counted_classes", "similar_pairs", "similarity_classes"]
