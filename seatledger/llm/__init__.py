"""Text corpus preparation for language model training.

Document DataFrames need an integer ``doc_id`` and a ``text`` column; vector DataFrames need an
integer ``vec_id`` and an ``embedding`` column. Extra columns may have any name: reporting
operators ignore them, while filtering and sorting operators pass them through unchanged. Each
operator documents how it handles nulls, ties and duplicate rows. Empty input always produces an
empty result with the usual schema.
"""
