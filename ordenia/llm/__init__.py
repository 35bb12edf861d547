"""Corpus preparation for language-model training: sharding, filtering, near duplicates, mixing, encoding."""
