"""Operators that turn crawled pages and raw text into training data for language models.

===================== ==========================================================================
``warc``              web archives with duplicate payloads stored as revisit records
``main_text``         main content extraction from HTML, based on text density across lines
``language_id``       language identification by words, falling back to character n-grams
``repetition``        quality filters based on the fraction of repeated text
``importance``        importance resampling to match a target corpus
``ppm``, ``unigram``  language models, applied by ``scoring``
``simhash``           near-duplicate clustering
``substrings``        removal of duplicate substrings, detected by ``de_bruijn``
``decontamination``   detection of documents that contain benchmark items
``bpe``               byte-pair encoding to token ids, and decoding
===================== ==========================================================================

Nothing else in the library imports this package.
"""
