{standard_feed}
