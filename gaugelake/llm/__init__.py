"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id``, a ``text`` column and any additional columns.
Operators that add columns overwrite input columns of the same name and pass the rest through;
operators that return a separate table ignore the additional columns.

Every row gets a result, including duplicates and rows with a null id. Only the two operators that
compare documents with each other rely on ids: they treat rows with the same id as one document.
"""
