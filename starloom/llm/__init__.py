"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames with a ``doc_id`` and a ``text``
column.  ``starloom.llm.jobs`` runs them over the tables of a folder, and
``corpus_pipeline`` at the repository top chains five of them.
"""
