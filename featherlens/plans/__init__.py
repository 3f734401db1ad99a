"""Jobs composed from the operators: import, build, publish, and one runner per named report."""
