"""Corpus preparation for language-model training: counting, mixing, sharding, packing, deduplication, search."""
