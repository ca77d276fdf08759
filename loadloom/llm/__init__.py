"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and read only the columns they
specify. No other part of the library imports this subpackage.
"""
