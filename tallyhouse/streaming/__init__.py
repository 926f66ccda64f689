"""Order event streaming: publishing, exactly-once ingestion and incrementally updated tables."""
