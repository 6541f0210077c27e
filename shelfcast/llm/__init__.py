"""Text corpus preparation for language model training. Not imported by the rest of the library.

Operators read only their documented columns (mostly ``doc_id`` and ``text``), so extra input
columns never collide with intermediate ones. Null text is always treated as an empty string.
See ``README.md`` in this directory for an overview.
"""
