"""Preparing text for language-model training: fingerprints, near-duplicate
and repeated-passage removal, quality scores, page text, license notices,
source mixing, sharding, vector search and tokenization, each as a Spark job."""
