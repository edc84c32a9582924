"""Operators that turn a raw text corpus into language model training data, with a job for each operator.

The rest of the library does not depend on this package. Unless documented otherwise, each row is a separate document,
including duplicate rows, and null text is treated as empty. Operators return the columns listed in `keep` (all by
default) followed by their output columns. An output column replaces any input column with the same name.
"""
