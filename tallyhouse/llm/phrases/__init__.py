"""Mine frequent phrases from a corpus and rank them as collocations.

``routing`` partitions the suffixes of all texts into buckets by their leading words, ``quicksort`` counts the
phrases in each bucket, and ``collocations`` scores and ranks them.
"""
