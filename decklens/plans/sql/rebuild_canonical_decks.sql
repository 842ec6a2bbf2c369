{stored_canonical}
