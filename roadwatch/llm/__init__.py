"""Preparing text corpora for language-model training: quality, duplicates, mixing, packing, storage."""
