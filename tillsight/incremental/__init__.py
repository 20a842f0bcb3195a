"""Tables maintained incrementally through idempotent batch merges."""
