"""Operators that prepare text for training language models.

They take documents as a DataFrame with an integer `doc_id` and a string `text`. Unless an operator
documents otherwise:

* null text is treated as empty, and empty input returns an empty result with the usual schema;
* texts are never truncated, regardless of length;
* other columns are ignored or passed through, and an added column overwrites any column of the same name;
* a row with a null `doc_id` can't be referenced, so it is never treated as a duplicate or as an original.

Nothing else in the library imports this package.
"""
