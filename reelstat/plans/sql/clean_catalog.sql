WITH standard AS ({standard_listings})
{clean_standard}
