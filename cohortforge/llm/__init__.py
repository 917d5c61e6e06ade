"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents with ``doc_id`` (bigint) and ``text``. Extra columns may have any
name: reports ignore them, and filters pass them through unchanged. IDs may be null or duplicated. Unless documented
otherwise, null text is treated as empty, each input row produces its own result, and empty input produces empty
output. Tasks load each text in full, so they need memory of a few dozen times the size of the longest text. The
entry points are in ``queries``.
"""
