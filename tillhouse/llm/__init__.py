"""Operators that turn raw documents into training data for language models.

=====================  ===========================================================
``url_filter``         allowlist and blocklist matching on hashed URL expressions
``quality_rules``      threshold rules over text statistics
``quality_neighbours`` quality scoring from labelled nearest neighbours
``toxicity``           toxicity classification with subword embeddings
``minhash``            near-duplicate document detection
``repeats``            repeated passage detection with suffix arrays
``embedding_join``     near-duplicate vector detection
``token_counts``       exact token counts
``mixing``             source mixing at target weights
``packing``            packing into fixed-length training sequences
=====================  ===========================================================

``queries`` applies each operator to a folder of tables. The rest of the library does not depend on this package.
"""
