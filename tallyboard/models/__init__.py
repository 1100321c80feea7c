"""Models trained on the usage history and the article master data."""
