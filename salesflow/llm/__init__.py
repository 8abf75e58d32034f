"""Operators that turn a crawled corpus into training data for language models.

Nothing else in the library depends on this package. A *document* is a row with ``doc_id`` and
``text``; a *page* is a row with ``page_id``, ``url`` and ``html``.
"""
