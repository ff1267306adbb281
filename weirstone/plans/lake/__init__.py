"""Data lake discovery: files, datasets, schemas and protection tags."""
