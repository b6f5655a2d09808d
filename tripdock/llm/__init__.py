"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators take *documents*: a DataFrame
with an integer ``doc_id`` and a string ``text`` column. Unless documented otherwise:

* null text is treated as an empty string, and long text is never truncated;
* every row is treated as a document, even if its id is null or duplicated;
* extra columns pass through, unless overwritten by an output column of the same name;
* empty input produces empty output.
"""
