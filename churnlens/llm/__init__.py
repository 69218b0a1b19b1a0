"""Operators that prepare text for language-model training: filtering, deduplication, scans, formatting, packing."""
