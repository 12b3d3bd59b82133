"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own general interface and, at its
end, the job that applies it to a folder of tables:

* ``licenses``          -- licence statements found by a set-similarity join.
* ``mixing``            -- sources replicated to target weights.
* ``languages``         -- language of a text from piece probabilities.
* ``boilerplate``       -- lines that spread over many sites.
* ``packing``           -- documents packed into sequences of equal length.
* ``embedding_links``   -- near-duplicate vectors.
* ``top_k``             -- exact nearest vectors by inner product.
* ``chat``              -- conversations as training text with a loss mask.
* ``simhash``           -- near-duplicate texts by fingerprint distance.
* ``token_counts``      -- tokens per text.
* ``manifest``          -- a tree of digests with a proof for every row.
* ``contamination``     -- passages of benchmark items inside documents.
* ``prefix_trie``       -- conversations that begin alike, as a tree.

``storage`` and ``components`` are shared by them.
"""
