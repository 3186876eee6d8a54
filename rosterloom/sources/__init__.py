"""Input readers, table publishing, and HTTP and database access."""
