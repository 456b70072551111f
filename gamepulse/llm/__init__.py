"""Operators that prepare a text corpus for language-model training.

Each module holds one operator and the query that runs it over a tables folder:

* ``quality``        rule thresholds certified on labelled documents
* ``pii``            personal data, by fixed patterns and a character model
* ``decontaminate``  verbatim benchmark passages in the corpus
* ``chat``           conversations as training text with a loss mask
* ``warc``           web archives, their index and capture histories
* ``bpe``            byte-level BPE encoding and decoding
* ``simhash``        near-duplicate documents by fingerprint distance
* ``language``       language shares of each document
* ``passages``       passages that repeat across documents
* ``sharding``       shards of near equal size
* ``whitening``      uncorrelated components of embeddings
* ``repair``         order of turns in broken conversations
* ``lattice``        near-duplicate embeddings
"""
