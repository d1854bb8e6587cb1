"""Corpus preparation for language-model training: scoring, filtering, de-duplication, packing and token files."""
