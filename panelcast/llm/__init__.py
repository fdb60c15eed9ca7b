"""Operators that turn web text into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string, and text is
never truncated. Duplicate rows produce duplicate results unless documented otherwise, and empty
input produces empty output. Extra columns pass through, but any that share a name with an output
column are overwritten.

Nothing else in the library depends on this subpackage.
"""
