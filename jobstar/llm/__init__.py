"""Operators for preparing language-model training data: cleaning, deduplication, scoring,
tokenizing and packing of documents."""
