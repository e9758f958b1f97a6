"""Operations for large text collections: cleaning, deduplication, scoring and packing of training data."""
