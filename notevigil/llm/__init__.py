"""Text corpus preprocessing for language model training.

The operators take a DataFrame with `doc_id` and `text`, and some also read `lang` and `source`.
Unless its docstring says otherwise, an operator returns every input row, including duplicates, with
its output columns added. An input column with the same name as an output column is overwritten; all
others pass through unchanged, regardless of their names.
"""
