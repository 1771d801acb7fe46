"""Text preprocessing for language models: filtering, deduplication, mixing, scoring and encoding.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` column and a
``text`` column. Nothing else in the library depends on this package.
"""
