"""Preparation of text, page and embedding corpora for language-model training."""
