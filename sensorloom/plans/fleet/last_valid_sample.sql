{{newest_valid_polls}}
