"""Sources: the reader database tables, the site file tree and the bucket inventory."""
