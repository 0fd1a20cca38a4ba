"""Structured Streaming jobs over the cart event feed and their versioned state tables."""
