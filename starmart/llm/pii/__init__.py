"""Format-preserving pseudonymization of personally identifiable information (PII)."""

from starmart.llm.pii.pseudonyms import pseudonymize, restore

__all__ = ["pseudonymize", "restore"]
