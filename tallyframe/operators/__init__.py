"""Table-level operations over ratings, the movie catalog and game orders."""
