"""Text corpus preprocessing for language model training.

Filtering:      ``urls``, ``licenses``, ``languages``, ``quality``, ``decontamination``
Deduplication:  ``near_duplicates`` (texts), ``similar_vectors`` (embeddings)
Tokenisation:   ``token_counts``, ``packing``, ``token_files``
Partitioning:   ``sharding``
Fine-tuning:    ``prefix_trie`` (conversations), ``hard_negatives`` (embeddings)

Every operator takes DataFrames and returns a DataFrame. ``queries`` applies each operator to a
directory of tables. Nothing else in the library depends on this package.
"""
