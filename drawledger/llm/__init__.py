"""Prepare text corpora for language-model training: archive, score, deduplicate, redact, pack.

Unless documented otherwise, each operator takes a DataFrame of documents with ``doc_id`` and
``text``, treats null text as an empty string, and ignores all other columns regardless of name.
"""
