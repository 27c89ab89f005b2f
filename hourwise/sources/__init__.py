"""Sources: the landing directory of feed files and the stored tables."""
