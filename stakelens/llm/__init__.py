"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface and the job
that applies it to landed tables (``<tables_dir>/<name>.parquet``):

* ``url_filters``      judges URLs by rules indexed under their rarest token
* ``warc``             writes and reads Zstandard WARC archives
* ``byte_bpe``         byte-level BPE encoding and decoding
* ``quality``          text quality by positive-unlabelled learning
* ``token_counts``     exact token counts of every prefix of a text
* ``decontamination``  finds benchmark passages with a suffix automaton
* ``repeated_passages`` removes word passages that occurred earlier
* ``toxicity``         finds toxic passages by maximum-scoring segments
* ``near_duplicates``  groups similar documents by chosen-path branching
* ``fingerprints``     closed-syncmer fingerprints and their likeness
* ``importance``       draws documents that resemble a target, by hashed word runs
* ``licenses``         finds licence notices and evaluates licence expressions
* ``lexical_search``   ranks documents for query items by shared terms

``arrow_batches``, ``word_hashes``, ``pretokens`` and ``components`` are shared helpers.
"""
