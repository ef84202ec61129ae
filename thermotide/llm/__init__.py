"""Operations of a training-data pipeline: filtering, tokenising, deduplicating, packing."""
