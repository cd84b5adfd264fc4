"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

* Rows are not sampled and texts are not truncated; only a classifier's training set is capped.
* Other input columns pass through, unless an output column of the same name overwrites them.
* Empty input produces an empty result with the normal output schema.
"""
