{standard_listings}
