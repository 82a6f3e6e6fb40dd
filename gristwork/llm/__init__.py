"""Operators that turn crawled pages, documents and their embeddings into training data for language models.

The operators read documents (``doc_id``, ``text``), pages (``page_id``, ``url``, ``html``) or vectors (``vec_id``,
``embedding``). Extra columns may have any name: they are ignored, or passed through when an operator returns its input
rows. ``jobs`` applies each operator to a stored table. Nothing else in the library depends on this package.
"""
