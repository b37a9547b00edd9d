"""Preparing text corpora, embeddings and web pages for language-model training."""
