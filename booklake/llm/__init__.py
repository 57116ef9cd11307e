"""Operators that prepare text corpora for model training: filtering, deduplication, tokenizing, search and formatting."""
