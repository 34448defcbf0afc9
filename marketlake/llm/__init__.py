"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Its operators share these conventions:

* Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
* Texts are processed in full, regardless of length. A task's memory scales with its longest text.
* Every row is a separate document, even if its id is null or duplicated.
* Functions named ``with_...`` preserve all rows and columns, overwriting any column with the same
  name as one they add. Other functions read only the columns they specify.
"""
