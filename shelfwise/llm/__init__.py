"""Operators that prepare text for language-model training: filtering, deduplication, packing and formatting."""
