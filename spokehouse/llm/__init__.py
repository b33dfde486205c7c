"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its docstring says
otherwise, every operator handles edge cases the same way:

* Null text is treated as an empty string, and long texts are never truncated.
* Each input row produces one output row, even if it is a duplicate or its ``doc_id`` is null.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name. An output column overwrites an input column of the same name.
"""
