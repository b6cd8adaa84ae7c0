"""Table storage with atomic overwrites and appends."""
