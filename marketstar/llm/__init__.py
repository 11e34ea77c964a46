"""Preparing text corpora for language models: scoring, filtering, deduplication and tokenising."""
