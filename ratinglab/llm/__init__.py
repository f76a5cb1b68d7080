"""Text corpus preparation for language-model training: scoring, filtering, deduplication, mixing and packing.

Operators read ``text`` and, where documented, ``doc_id`` (an integer), ``lang``, ``source`` or ``label``. Operators
that annotate documents preserve all input rows and columns, except that an added column overwrites any input column
with the same name.
"""
