"""Prepare text corpora for language-model training: filter, deduplicate, decontaminate, mix and tokenise.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and ignore all other columns, regardless of name.
"""
