"""Reading delivered event files, narrowing types and writing compact tables."""
