"""Near-duplicate document detection using MinHash over word shingles."""

from starmart.llm.minhash.dedup import drop_near_duplicates, near_duplicate_groups

__all__ = ["drop_near_duplicates", "near_duplicate_groups"]
