"""Training-data operators: deduplication, filtering, decontamination, archiving and packing of text corpora."""
