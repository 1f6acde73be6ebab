"""Operators that prepare a corpus of documents for training a language model.

All operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* Each input row produces its own result, including duplicates and rows with a null id. Empty input gives empty output.
* Other columns are passed through, but are overwritten by output columns of the same name.
* The input may be read more than once, so it should be a stored table or a simple selection from one.
"""
