"""Notification jobs: storage, inboxes and digests."""
