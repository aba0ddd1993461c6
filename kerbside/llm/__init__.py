"""Text corpus preparation for language model training: deduplication, scoring, mixing and sharding.

Operators take a DataFrame with the columns `doc_id` and `text`. Unless documented otherwise, they
return one row per input row, and no rows for empty input. Other input columns pass through, but are
overwritten by output columns of the same name. Null text is treated as having no words.
"""
