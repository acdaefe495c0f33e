"""Jobs: operators composed over tables in a data folder or a catalog."""
