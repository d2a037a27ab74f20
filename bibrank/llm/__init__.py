"""Preparing text corpora for language-model training.

Each module is one operator over a DataFrame of texts, vectors or conversations:
``neighbours``, ``tokens``, ``language``, ``surrogates``, ``lines``, ``mixing``,
``secrets``, ``simhash``, ``chat`` and ``quality``.  ``queries`` applies them to a
folder of tables.
"""
