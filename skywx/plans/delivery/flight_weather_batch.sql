SELECT * FROM $home_pairs
