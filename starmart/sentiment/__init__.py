"""Sentiment analysis of review messages."""
