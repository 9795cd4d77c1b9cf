"""Exact substring deduplication: remove long strings that occur more than once in a corpus."""

from starmart.llm.substrings.dedup import remove_repeated_strings

__all__ = ["remove_repeated_strings"]
