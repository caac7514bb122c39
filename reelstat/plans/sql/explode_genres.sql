WITH standard AS ({standard_listings}), clean AS ({clean_standard})
{tags_clean}
