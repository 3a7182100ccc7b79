"""Preparation of text corpora for language-model training: scoring, de-duplication, archives, packing."""
