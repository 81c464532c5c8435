"""Load plans: orchestration and failure handling for loading source batches into tables."""
