{canonical}
