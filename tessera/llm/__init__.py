"""Operators for preparing language-model training data: language identification, boilerplate and
near-duplicate removal, benchmark decontamination, license and toxicity scans, language-model
scoring, sequence packing and nearest-neighbour search over embeddings."""
