"""Operators that preprocess a text corpus for language model training.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. All operators handle
edge cases the same way:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Rows with a null `doc_id` are dropped, since results cannot reference them.
- Rows are deduplicated by `doc_id`, keeping the row with the maximum `text`.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

from heftcast.session import register_pickle_by_value

register_pickle_by_value(__name__)
