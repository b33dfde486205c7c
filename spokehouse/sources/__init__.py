"""Raw data readers, feed response parsing and table storage."""
