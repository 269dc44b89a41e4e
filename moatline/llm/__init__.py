"""Preparing text corpora for language-model training: filters, deduplication, privacy and token output."""
