"""Preparation of text corpora for language-model training: cleaning, filtering,
de-duplicating, tokenizing and packing documents at cluster scale."""
