"""Advisory models trained on the feed and data steward decisions. They never modify records."""
