"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with `doc_id` (an integer) and `text` columns; some also
require `source` or `lang`. They select only those columns, so extra input columns never cause name
collisions with their internal columns. Nothing else in the library depends on this package.
"""
