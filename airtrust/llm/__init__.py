"""Prepare a text corpus for training language models: filter, deduplicate, decontaminate, redact and mix it.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators preserve every input row and add their
results as columns. These overwrite input columns of the same name; all other columns pass through. Audits,
searches and grouping operations return DataFrames with their own schemas.
"""
