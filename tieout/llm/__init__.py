"""Text corpus preprocessing for training: filtering, deduplication, search and tokenization.

Nothing else in the library depends on this package. Document operators read the ``doc_id`` and ``text`` columns.
"""
