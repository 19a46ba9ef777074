"""Operators that prepare text for language model training. The rest of the library does not depend on them.

``quality``          a Naive Bayes support vector classifier over n-grams
``boilerplate``      removal of lines repeated across a large fraction of a site's pages
``near_duplicates``  near-duplicate clusters, found by Order MinHash and verified by alignment
``mixing``           upsampling and downsampling of sources to target weights
``packing``          length bucketing to minimize padding, and batching within a token budget
``chat``             formatting of conversations as training text with a loss mask
``url_rules``        nested allow and block rules for hosts and paths
``warc``             WARC records and files
``archive``          a WARC record store with payload deduplication
``multi_index``      approximate nearest neighbour search using learned binary codes
``exact_search``     exact top-k search, pruned by segment statistics
``queries``          entry points for running these operators on a directory of Parquet tables
"""
