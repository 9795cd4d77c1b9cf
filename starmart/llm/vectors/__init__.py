"""Exact similarity search and near-duplicate detection for embeddings."""

from starmart.llm.vectors.dedup import near_duplicate_vectors
from starmart.llm.vectors.search import top_inner_products
from starmart.llm.vectors.values import quantized

__all__ = ["near_duplicate_vectors", "quantized", "top_inner_products"]
