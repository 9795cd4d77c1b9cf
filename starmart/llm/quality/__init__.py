"""Supervised document quality classification for filtering training data."""

from starmart.llm.quality.classifier import QualityClassifier

__all__ = ["QualityClassifier"]
