"""Table loading and maintenance: keyed imports, constraint checks, wide-column cells and backups."""
