"""Operators that prepare large text collections for training language models.

Each module holds one operator over DataFrames, plus the ready-made query that
applies it to a folder of landed tables:

- ``toxicity``: scores texts by how well two trained dictionaries compress them.
- ``mixing``: draws documents from many sources so that each source meets its share.
- ``vector_dedup``: links near-identical embedding vectors.
- ``html_text``: extracts the main text of web pages.
- ``ngram_join``: links documents that share most of their word runs.
- ``vector_search``: exact nearest rows by inner product.
- ``packing``: fills fixed-length token sequences with whole documents.
- ``warc``: writes web archives and reads them back, damaged ones included.
- ``preferences``: renders pairs of conversations for preference training.
- ``url_rules``: judges URLs against allow and block rules.
- ``ranked_search``: ranks documents for each of many text items.
- ``conversation_trie``: the prefix tree of conversations, and what sharing prefixes saves.
- ``bpe``: encodes texts with a byte-pair vocabulary and decodes them again.

``shingles`` and ``components`` hold what several of them share.
"""
