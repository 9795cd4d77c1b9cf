"""A Spark warehouse for marketplace data: star schema, reports, audits, streams and models."""

from starmart.marketplace import Marketplace

__all__ = ["Marketplace"]
