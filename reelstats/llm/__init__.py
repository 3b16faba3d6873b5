"""Preparation of text corpora for language-model training.

Operators over tables of documents, web pages and embeddings: main-text extraction,
URL rules, quality and toxicity scores, near-duplicate detection, tokenisation, token
storage, packing and nearest-neighbour search. `jobs` applies them to a folder of tables.
"""
