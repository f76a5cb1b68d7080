"""Sparse matrices stored as tables of entries: summaries, products, distances and singular value decompositions."""
