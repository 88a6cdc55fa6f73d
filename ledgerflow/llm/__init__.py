"""Preparation of text corpora for language-model training.

Every operator takes a ``documents`` DataFrame with at least ``doc_id`` and ``text``;
other columns pass through or are ignored, whatever their names.
"""
