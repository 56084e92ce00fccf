"""Preparing text corpora for language-model training.

Every module holds one operator on a table of documents (``doc_id``,
``text``): deduplication, scoring, filtering, decontamination, personal data
and tokenisation. ``text_blocks`` has the array helpers they share.
"""
