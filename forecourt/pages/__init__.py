"""Parse stored HTML pages into search snapshots and offer records."""
