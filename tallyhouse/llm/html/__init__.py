"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

``markup`` and ``dom`` parse a page, ``hints`` derives hints from its tags and attributes, and ``features``
computes node features. ``examples`` and ``layouts`` provide labelled training data, ``boosting`` fits the model,
and ``extraction`` applies it to a DataFrame and decodes the node scores into each page's main text.
"""
