"""Spark operators that prepare language model training data from raw text and web pages.

Each operator has its own module and works on any DataFrame:

- ``urls`` and ``html``: URL filtering and main-content extraction.
- ``language``, ``quality`` and ``toxicity``: models trained on the corpus to score each document.
- ``exact_dedup``, ``jaccard`` and ``substrings``: exact, near-duplicate and substring deduplication.
- ``decontamination``: benchmark overlap detection.
- ``token_counts`` and ``packing``: token counts per section, and sequence packing for a given data mixture.
- ``phrases`` and ``clustering``: collocation extraction and embedding clustering.

``queries`` applies the operators to a snapshot's tables. Nothing else in the library depends on this package.
"""
