"""Text preprocessing for language model training: extraction, filtering, scoring and tokenization.

Nothing else in casetide depends on this package.
"""
