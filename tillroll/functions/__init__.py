"""Column helpers: clocks and windows, text matching, cart ids and keys, defaults, hot-group order statistics."""
