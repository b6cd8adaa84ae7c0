"""Tables maintained incrementally with Structured Streaming micro-batches."""
