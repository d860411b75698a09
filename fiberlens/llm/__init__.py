"""Preparing text corpora for model training: quality selection, near-duplicate and
repeated-passage removal, benchmark decontamination, toxicity scores, page text,
source mixing, preference pairs, nearest neighbours and packed token files."""
