"""Preparing text corpora for language-model training: cleaning, deduplicating, mixing, tokenising and searching."""
