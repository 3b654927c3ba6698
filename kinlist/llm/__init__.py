"""Text corpus preprocessing for language-model training. Nothing else in kinlist imports this.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text``, treat null
text as empty, and pass other columns through. An output column replaces any input column with
the same name. Empty input produces an empty result with the usual schema.
"""
