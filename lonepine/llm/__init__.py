"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, null text
is treated as empty, each row is a separate document even if its id is null or duplicated, empty
input produces empty output, and output columns overwrite input columns with the same name.
"""
