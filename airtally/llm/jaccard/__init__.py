"""Exact near-duplicate clustering by the Jaccard similarity of word shingles.

Uses the adaptive prefix filter of Wang, Li and Feng (2012). ``prefixes`` sorts each text's shingles
by ascending frequency and selects its prefix, ``tiles`` co-locates texts that share a prefix
shingle and links matching pairs, ``components`` computes the connected components, and ``join``
orchestrates these steps.
"""
