"""Message topic operations: publishing, replay, deduplication, dead-letter queues, consumer lag and retention."""
