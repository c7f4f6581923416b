"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns Spark DataFrames:

* ``line_dedup``      -- delete runs of lines that occurred earlier in the corpus
* ``substring_dedup`` -- delete byte strings that occurred earlier in the corpus
* ``top_k``           -- exact inner-product search over vectors
* ``decontaminate``   -- find benchmark passages in training documents
* ``licenses``        -- find licence phrases and notices
* ``near_duplicates`` -- group documents with nearly the same word shingles
* ``html_text``       -- main text of web pages
* ``compression_lm``  -- score texts with unigram and bit-mixing language models
* ``pieces``          -- encode and decode with a merge-type subword vocabulary
* ``quality``         -- classify documents as good or poor prose
* ``whitening``       -- vectors on their principal components, with variance 1
* ``hard_negatives``  -- close vectors of other labels, for contrastive training
* ``exact_dedup``     -- keep one of all equal texts

``textbytes``, ``vectors`` and ``rows`` hold what the operators share, ``components`` finds
connected components, and ``queries`` has one ready-made job per operator.
Nothing outside this package imports it.
"""
