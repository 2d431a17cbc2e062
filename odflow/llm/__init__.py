"""Operators that prepare text and embeddings for language-model training.

Each module holds one operator as a function from DataFrames to DataFrames:

* ``language_id``      -- language of a text, known words first, then n-grams
* ``quality``          -- text quality from a line-level random field
* ``exact_dedup``      -- exact duplicates by complete content
* ``near_dedup``       -- near duplicates by word shingles
* ``passage_dedup``    -- long byte strings that occur more than once
* ``embedding_dedup``  -- near-duplicate vectors by cosine
* ``byte_bpe``         -- byte-level BPE encoding and decoding
* ``packing``          -- documents packed into fixed-length sequences
* ``sharding``         -- balanced shards that keep linked documents together
* ``licenses``         -- licence notices by rare words and their positions
* ``collocations``     -- word pairs and triples that stand together more often than by chance
* ``ranked_search``    -- the best documents for many queries, sharing their common words
* ``vector_search``    -- approximate nearest neighbours with learned partitions

``queries`` applies them to the tables of a folder.
"""
