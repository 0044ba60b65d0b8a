"""Operators that turn raw documents, web pages and chats into training data for language models.

``quality``        line labelling with a conditional random field, and document-level quality rules
``simhash``        near-duplicate detection using SimHash with pigeonring filtering
``substrings``     cross-document substring deduplication using fixed-block anchors
``decontaminate``  benchmark contamination detection using MinHash containment search
``secret_scan``    credential detection using patterns and randomness tests
``licenses``       detection of licence notices, identifier tags and licence expressions
``toxicity``       toxicity scoring with a learned, weighted lexicon that handles obfuscated spellings
``html_text``      main text extraction from web pages
``tool_calls``     chat formatting as canonical JSON, with linked, ordered and validated tool calls
``bpe``            streaming byte-pair encoding and decoding
``jobs``           jobs that apply each operator to the tables in a corpus directory

Nothing else in the library depends on this package.
"""
