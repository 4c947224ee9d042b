"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Both may
contain duplicates and nulls: null text is treated as empty, and each row is evaluated on its own text. Other columns
are never read. Operators that add columns overwrite any with the same name and preserve the rest.
"""
