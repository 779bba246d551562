"""Vocabularies and column expressions of the baggage feed."""

from bagtrail.functions import columns, vocab

__all__ = ["columns", "vocab"]
